-- Nulls (and NaNs in double columns) of every column of every delivered table.
SELECT 'tender_notices' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'data_pubblicazione' AS column_name, count(*) FILTER (WHERE data_pubblicazione IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'settore' AS column_name, count(*) FILTER (WHERE settore IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'cig_accordo_quadro' AS column_name, count(*) FILTER (WHERE cig_accordo_quadro IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'cod_tipo_scelta_contraente' AS column_name, count(*) FILTER (WHERE cod_tipo_scelta_contraente IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'tipo_scelta_contraente' AS column_name, count(*) FILTER (WHERE tipo_scelta_contraente IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'cod_modalita_realizzazione' AS column_name, count(*) FILTER (WHERE cod_modalita_realizzazione IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'modalita_realizzazione' AS column_name, count(*) FILTER (WHERE modalita_realizzazione IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'anno_pubblicazione' AS column_name, count(*) FILTER (WHERE anno_pubblicazione IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'cod_cpv' AS column_name, count(*) FILTER (WHERE cod_cpv IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'sezione_regionale' AS column_name, count(*) FILTER (WHERE sezione_regionale IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'oggetto_principale_contratto' AS column_name, count(*) FILTER (WHERE oggetto_principale_contratto IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'importo_lotto' AS column_name, count(*) FILTER (WHERE importo_lotto IS NULL OR isnan(importo_lotto)) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'stato' AS column_name, count(*) FILTER (WHERE stato IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'flag_prevalente' AS column_name, count(*) FILTER (WHERE flag_prevalente IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'cf_amministrazione_appaltante' AS column_name, count(*) FILTER (WHERE cf_amministrazione_appaltante IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'oggetto_lotto' AS column_name, count(*) FILTER (WHERE oggetto_lotto IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'tender_notices' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM tender_notices
UNION ALL
SELECT 'awards' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'id_aggiudicazione' AS column_name, count(*) FILTER (WHERE id_aggiudicazione IS NULL) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'data_aggiudicazione_definitiva' AS column_name, count(*) FILTER (WHERE data_aggiudicazione_definitiva IS NULL) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'criterio_aggiudicazione' AS column_name, count(*) FILTER (WHERE criterio_aggiudicazione IS NULL) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'importo_aggiudicazione' AS column_name, count(*) FILTER (WHERE importo_aggiudicazione IS NULL OR isnan(importo_aggiudicazione)) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'ribasso_aggiudicazione' AS column_name, count(*) FILTER (WHERE ribasso_aggiudicazione IS NULL OR isnan(ribasso_aggiudicazione)) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'numero_offerte_ammesse' AS column_name, count(*) FILTER (WHERE numero_offerte_ammesse IS NULL) AS missing FROM awards
UNION ALL
SELECT 'awards' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM awards
UNION ALL
SELECT 'publications' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM publications
UNION ALL
SELECT 'publications' AS table_name, 'data_guce' AS column_name, count(*) FILTER (WHERE data_guce IS NULL) AS missing FROM publications
UNION ALL
SELECT 'publications' AS table_name, 'data_guri' AS column_name, count(*) FILTER (WHERE data_guri IS NULL) AS missing FROM publications
UNION ALL
SELECT 'publications' AS table_name, 'data_albo' AS column_name, count(*) FILTER (WHERE data_albo IS NULL) AS missing FROM publications
UNION ALL
SELECT 'publications' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM publications
UNION ALL
SELECT 'contract_starts' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM contract_starts
UNION ALL
SELECT 'contract_starts' AS table_name, 'data_stipula_contratto' AS column_name, count(*) FILTER (WHERE data_stipula_contratto IS NULL) AS missing FROM contract_starts
UNION ALL
SELECT 'contract_starts' AS table_name, 'data_inizio_effettiva' AS column_name, count(*) FILTER (WHERE data_inizio_effettiva IS NULL) AS missing FROM contract_starts
UNION ALL
SELECT 'contract_starts' AS table_name, 'data_termine_contrattuale' AS column_name, count(*) FILTER (WHERE data_termine_contrattuale IS NULL) AS missing FROM contract_starts
UNION ALL
SELECT 'contract_starts' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM contract_starts
UNION ALL
SELECT 'progress_states' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM progress_states
UNION ALL
SELECT 'progress_states' AS table_name, 'numero_sal' AS column_name, count(*) FILTER (WHERE numero_sal IS NULL) AS missing FROM progress_states
UNION ALL
SELECT 'progress_states' AS table_name, 'data_emissione_sal' AS column_name, count(*) FILTER (WHERE data_emissione_sal IS NULL) AS missing FROM progress_states
UNION ALL
SELECT 'progress_states' AS table_name, 'importo_sal' AS column_name, count(*) FILTER (WHERE importo_sal IS NULL OR isnan(importo_sal)) AS missing FROM progress_states
UNION ALL
SELECT 'progress_states' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM progress_states
UNION ALL
SELECT 'suspensions' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM suspensions
UNION ALL
SELECT 'suspensions' AS table_name, 'data_sospensione' AS column_name, count(*) FILTER (WHERE data_sospensione IS NULL) AS missing FROM suspensions
UNION ALL
SELECT 'suspensions' AS table_name, 'data_ripresa' AS column_name, count(*) FILTER (WHERE data_ripresa IS NULL) AS missing FROM suspensions
UNION ALL
SELECT 'suspensions' AS table_name, 'descrizione_motivo' AS column_name, count(*) FILTER (WHERE descrizione_motivo IS NULL) AS missing FROM suspensions
UNION ALL
SELECT 'suspensions' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM suspensions
UNION ALL
SELECT 'variants' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM variants
UNION ALL
SELECT 'variants' AS table_name, 'data_approvazione_variante' AS column_name, count(*) FILTER (WHERE data_approvazione_variante IS NULL) AS missing FROM variants
UNION ALL
SELECT 'variants' AS table_name, 'cod_motivo_variante' AS column_name, count(*) FILTER (WHERE cod_motivo_variante IS NULL) AS missing FROM variants
UNION ALL
SELECT 'variants' AS table_name, 'motivo_variante' AS column_name, count(*) FILTER (WHERE motivo_variante IS NULL) AS missing FROM variants
UNION ALL
SELECT 'variants' AS table_name, 'importo_variante' AS column_name, count(*) FILTER (WHERE importo_variante IS NULL OR isnan(importo_variante)) AS missing FROM variants
UNION ALL
SELECT 'variants' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM variants
UNION ALL
SELECT 'subcontracts' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'data_autorizzazione' AS column_name, count(*) FILTER (WHERE data_autorizzazione IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'cod_categoria' AS column_name, count(*) FILTER (WHERE cod_categoria IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'descrizione_categoria' AS column_name, count(*) FILTER (WHERE descrizione_categoria IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'importo_subappalto' AS column_name, count(*) FILTER (WHERE importo_subappalto IS NULL OR isnan(importo_subappalto)) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'cf_subappaltatore' AS column_name, count(*) FILTER (WHERE cf_subappaltatore IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'subcontracts' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM subcontracts
UNION ALL
SELECT 'contract_ends' AS table_name, 'cig' AS column_name, count(*) FILTER (WHERE cig IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'data_effettiva_ultimazione' AS column_name, count(*) FILTER (WHERE data_effettiva_ultimazione IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'cod_motivo_risoluzione' AS column_name, count(*) FILTER (WHERE cod_motivo_risoluzione IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'motivo_risoluzione' AS column_name, count(*) FILTER (WHERE motivo_risoluzione IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'cod_motivo_interruzione_anticipata' AS column_name, count(*) FILTER (WHERE cod_motivo_interruzione_anticipata IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'motivo_interruzione_anticipata' AS column_name, count(*) FILTER (WHERE motivo_interruzione_anticipata IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'data_cert_collaudo' AS column_name, count(*) FILTER (WHERE data_cert_collaudo IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'esito_collaudo' AS column_name, count(*) FILTER (WHERE esito_collaudo IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contract_ends' AS table_name, 'data_inserimento' AS column_name, count(*) FILTER (WHERE data_inserimento IS NULL) AS missing FROM contract_ends
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'cf_amministrazione_appaltante' AS column_name, count(*) FILTER (WHERE cf_amministrazione_appaltante IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'denominazione' AS column_name, count(*) FILTER (WHERE denominazione IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'natura_giuridica_codice' AS column_name, count(*) FILTER (WHERE natura_giuridica_codice IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'natura_giuridica_descrizione' AS column_name, count(*) FILTER (WHERE natura_giuridica_descrizione IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'citta_nome' AS column_name, count(*) FILTER (WHERE citta_nome IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'contracting_authorities' AS table_name, 'sezione_regionale' AS column_name, count(*) FILTER (WHERE sezione_regionale IS NULL) AS missing FROM contracting_authorities
UNION ALL
SELECT 'ted_matches' AS table_name, 'cig_ted' AS column_name, count(*) FILTER (WHERE cig_ted IS NULL) AS missing FROM ted_matches
UNION ALL
SELECT 'ted_matches' AS table_name, 'ted_doc' AS column_name, count(*) FILTER (WHERE ted_doc IS NULL) AS missing FROM ted_matches
UNION ALL
SELECT 'csv_exports' AS table_name, 'file_name' AS column_name, count(*) FILTER (WHERE file_name IS NULL) AS missing FROM csv_exports
UNION ALL
SELECT 'csv_exports' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE body IS NULL) AS missing FROM csv_exports
