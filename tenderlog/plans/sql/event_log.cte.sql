-- Stage one as plain SQL windows: cleaned notices, cohort, events, case selection, fill.
clean_notices AS (
  SELECT *,
    replace(replace(replace(sezione_regionale0, 'SEZIONE REGIONALE  ', ''), 'SEZIONE REGIONALE ', ''), 'PROVINCIA AUTONOMA DI', 'PA') AS sezione_regionale,
    replace(replace(replace(oggetto_principale_contratto0, 'FORNITURE', 'U'), 'SERVIZI', 'S'), 'LAVORI', 'W') AS oggetto_principale_contratto,
    CASE WHEN isnan(importo_lotto0) THEN NULL ELSE importo_lotto0 END AS importo_lotto,
    replace(settore0, 'SETTORI ', '') AS settore,
    substr(cod_cpv, 1, 2) AS cpv_division,
    CASE WHEN cig_accordo_quadro IS NOT NULL THEN '1' ELSE '0' END AS accordo_quadro
  FROM (SELECT DISTINCT * RENAME (sezione_regionale AS sezione_regionale0, oggetto_principale_contratto AS oggetto_principale_contratto0, importo_lotto AS importo_lotto0, settore AS settore0) FROM tender_notices)
),
cohort_notices AS (
  SELECT * FROM clean_notices
  WHERE settore = 'ORDINARI' AND accordo_quadro = '0'
    AND cod_tipo_scelta_contraente IN ('24', '27', '1', '4', '34', '8', '6')
    AND cod_modalita_realizzazione IN ('1', '11', '7')
    AND anno_pubblicazione IN ('2016', '2017', '2018', '2019', '2020', '2021', '2022')
),
log_events AS (
  SELECT * FROM (
  SELECT cig AS case_id, 'TENDER_NOTICE' AS event_name, CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END AS event_timestamp, 0 AS activity_rank,
    oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione
  FROM cohort_notices
  UNION ALL
  SELECT cig, 'PUBLICATIONS-EU', CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END, 1, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM publications)
  UNION ALL
  SELECT cig, 'PUBLICATIONS-IT', CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END, 2, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM publications)
  UNION ALL
  SELECT cig, 'AWARDS', CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END, 3, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM awards)
  UNION ALL
  SELECT cig, 'CONTRACT_START', CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END, 4, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM contract_starts)
  UNION ALL
  SELECT cig, 'SUBCONTRACTS', CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END, 5, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM subcontracts)
  UNION ALL
  SELECT cig, 'PROGRESS_STATES', CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END, 6, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM progress_states)
  UNION ALL
  SELECT cig, 'SUSPENSIONS', CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END, 7, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM suspensions)
  UNION ALL
  SELECT cig, 'REPRISE', CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END, 8, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM suspensions)
  UNION ALL
  SELECT cig, 'VARIANTS', CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END, 9, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM variants)
  UNION ALL
  SELECT cig, 'CONTRACT_END', CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END, 10, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM contract_ends)
  UNION ALL
  SELECT cig, 'TESTING', CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END, 11, NULL::VARCHAR AS oggetto_principale_contratto, NULL::VARCHAR AS accordo_quadro, NULL::DOUBLE AS importo_lotto, NULL::VARCHAR AS cpv_division, NULL::VARCHAR AS sezione_regionale, NULL::VARCHAR AS cod_tipo_scelta_contraente, NULL::VARCHAR AS cod_modalita_realizzazione
  FROM (SELECT DISTINCT * FROM contract_ends)
  ) WHERE event_timestamp IS NOT NULL
),
kept_events AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY case_id) AS case_len,
      first_value(event_name) OVER (PARTITION BY case_id ORDER BY event_timestamp, activity_rank, event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS first_event
    FROM log_events
  ) WHERE first_event = 'TENDER_NOTICE'
),
filled_events AS (
  SELECT case_id, event_name, event_timestamp, activity_rank,
    coalesce(last_value(oggetto_principale_contratto IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(oggetto_principale_contratto IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS oggetto_principale_contratto,
    coalesce(last_value(accordo_quadro IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(accordo_quadro IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS accordo_quadro,
    coalesce(last_value(importo_lotto IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(importo_lotto IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS importo_lotto,
    coalesce(last_value(cpv_division IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(cpv_division IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cpv_division,
    coalesce(last_value(sezione_regionale IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(sezione_regionale IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS sezione_regionale,
    coalesce(last_value(cod_tipo_scelta_contraente IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(cod_tipo_scelta_contraente IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cod_tipo_scelta_contraente,
    coalesce(last_value(cod_modalita_realizzazione IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(cod_modalita_realizzazione IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cod_modalita_realizzazione,
    case_len
  FROM kept_events
  WINDOW w AS (PARTITION BY case_id ORDER BY event_timestamp, activity_rank, event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST)
),
event_log AS (
  SELECT case_id, event_name, event_timestamp, oggetto_principale_contratto, accordo_quadro, importo_lotto,
    cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione, case_len
  FROM filled_events
  WHERE sezione_regionale IS NULL OR sezione_regionale <> 'NON CLASSIFICATO'
)
