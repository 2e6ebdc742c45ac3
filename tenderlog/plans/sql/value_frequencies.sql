-- uses: event_log
WITH f AS (
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'cig' AS "Column", cig::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE cig IS NOT NULL GROUP BY cig)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'oggetto_principale_contratto' AS "Column", oggetto_principale_contratto::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE oggetto_principale_contratto IS NOT NULL GROUP BY oggetto_principale_contratto)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'accordo_quadro' AS "Column", accordo_quadro::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE accordo_quadro IS NOT NULL GROUP BY accordo_quadro)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'stato' AS "Column", stato::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE stato IS NOT NULL GROUP BY stato)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'settore' AS "Column", settore::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE settore IS NOT NULL GROUP BY settore)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'cod_tipo_scelta_contraente' AS "Column", cod_tipo_scelta_contraente::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE cod_tipo_scelta_contraente IS NOT NULL GROUP BY cod_tipo_scelta_contraente)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'tipo_scelta_contraente' AS "Column", tipo_scelta_contraente::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE tipo_scelta_contraente IS NOT NULL GROUP BY tipo_scelta_contraente)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'cod_modalita_realizzazione' AS "Column", cod_modalita_realizzazione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE cod_modalita_realizzazione IS NOT NULL GROUP BY cod_modalita_realizzazione)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'modalita_realizzazione' AS "Column", modalita_realizzazione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE modalita_realizzazione IS NOT NULL GROUP BY modalita_realizzazione)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'sezione_regionale' AS "Column", sezione_regionale::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE sezione_regionale IS NOT NULL GROUP BY sezione_regionale)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'anno_pubblicazione' AS "Column", anno_pubblicazione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE anno_pubblicazione IS NOT NULL GROUP BY anno_pubblicazione)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'cpv_division' AS "Column", cpv_division::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE cpv_division IS NOT NULL GROUP BY cpv_division)
UNION ALL
SELECT * FROM (SELECT 'tender_notices' AS table_name, 'flag_prevalente' AS "Column", flag_prevalente::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM clean_notices WHERE flag_prevalente IS NOT NULL GROUP BY flag_prevalente)
UNION ALL
SELECT * FROM (SELECT 'awards' AS table_name, 'criterio_aggiudicazione' AS "Column", criterio_aggiudicazione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM awards) WHERE criterio_aggiudicazione IS NOT NULL GROUP BY criterio_aggiudicazione)
UNION ALL
SELECT * FROM (SELECT 'contract_ends' AS table_name, 'esito_collaudo' AS "Column", esito_collaudo::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contract_ends) WHERE esito_collaudo IS NOT NULL GROUP BY esito_collaudo)
UNION ALL
SELECT * FROM (SELECT 'contract_ends' AS table_name, 'cod_motivo_risoluzione' AS "Column", cod_motivo_risoluzione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contract_ends) WHERE cod_motivo_risoluzione IS NOT NULL GROUP BY cod_motivo_risoluzione)
UNION ALL
SELECT * FROM (SELECT 'contract_ends' AS table_name, 'motivo_risoluzione' AS "Column", motivo_risoluzione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contract_ends) WHERE motivo_risoluzione IS NOT NULL GROUP BY motivo_risoluzione)
UNION ALL
SELECT * FROM (SELECT 'contract_ends' AS table_name, 'cod_motivo_interruzione_anticipata' AS "Column", cod_motivo_interruzione_anticipata::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contract_ends) WHERE cod_motivo_interruzione_anticipata IS NOT NULL GROUP BY cod_motivo_interruzione_anticipata)
UNION ALL
SELECT * FROM (SELECT 'contract_ends' AS table_name, 'motivo_interruzione_anticipata' AS "Column", motivo_interruzione_anticipata::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contract_ends) WHERE motivo_interruzione_anticipata IS NOT NULL GROUP BY motivo_interruzione_anticipata)
UNION ALL
SELECT * FROM (SELECT 'suspensions' AS table_name, 'descrizione_motivo' AS "Column", descrizione_motivo::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM suspensions) WHERE descrizione_motivo IS NOT NULL GROUP BY descrizione_motivo)
UNION ALL
SELECT * FROM (SELECT 'contracting_authorities' AS table_name, 'natura_giuridica_codice' AS "Column", natura_giuridica_codice::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contracting_authorities) WHERE natura_giuridica_codice IS NOT NULL GROUP BY natura_giuridica_codice)
UNION ALL
SELECT * FROM (SELECT 'contracting_authorities' AS table_name, 'natura_giuridica_descrizione' AS "Column", natura_giuridica_descrizione::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM contracting_authorities) WHERE natura_giuridica_descrizione IS NOT NULL GROUP BY natura_giuridica_descrizione)
UNION ALL
SELECT * FROM (SELECT 'subcontracts' AS table_name, 'cod_categoria' AS "Column", cod_categoria::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM subcontracts) WHERE cod_categoria IS NOT NULL GROUP BY cod_categoria)
UNION ALL
SELECT * FROM (SELECT 'subcontracts' AS table_name, 'descrizione_categoria' AS "Column", descrizione_categoria::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM subcontracts) WHERE descrizione_categoria IS NOT NULL GROUP BY descrizione_categoria)
UNION ALL
SELECT * FROM (SELECT 'variants' AS table_name, 'cod_motivo_variante' AS "Column", cod_motivo_variante::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM variants) WHERE cod_motivo_variante IS NOT NULL GROUP BY cod_motivo_variante)
UNION ALL
SELECT * FROM (SELECT 'variants' AS table_name, 'motivo_variante' AS "Column", motivo_variante::VARCHAR AS "Value", count(*) AS n, sum(count(*)) OVER () AS total FROM (SELECT DISTINCT * FROM variants) WHERE motivo_variante IS NOT NULL GROUP BY motivo_variante)
)
SELECT table_name, "Column", "Value", round_even(n / total * 100, 2) AS "Frequency (%)" FROM f
