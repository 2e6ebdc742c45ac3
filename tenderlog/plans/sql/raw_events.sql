-- uses: event_log
SELECT * FROM (
SELECT cig AS case_id, 'TENDER_NOTICE' AS event_name, (CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) AS event_timestamp, oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione FROM clean_notices
UNION ALL
SELECT cig, 'PUBLICATIONS-EU', (CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT cig, 'PUBLICATIONS-IT', (CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT cig, 'AWARDS', (CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM awards)
UNION ALL
SELECT cig, 'CONTRACT_START', (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM contract_starts)
UNION ALL
SELECT cig, 'SUBCONTRACTS', (CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM subcontracts)
UNION ALL
SELECT cig, 'PROGRESS_STATES', (CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM progress_states)
UNION ALL
SELECT cig, 'SUSPENSIONS', (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT cig, 'REPRISE', (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT cig, 'VARIANTS', (CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM variants)
UNION ALL
SELECT cig, 'CONTRACT_END', (CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM contract_ends)
UNION ALL
SELECT cig, 'TESTING', (CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END), NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione FROM (SELECT DISTINCT * FROM contract_ends)
) WHERE event_timestamp IS NOT NULL
