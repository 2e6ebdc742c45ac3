-- uses: event_log
WITH spans AS (
  SELECT DISTINCT case_id, first_value(sezione_regionale) OVER (PARTITION BY case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS region,
    date_trunc('month', min(event_timestamp) OVER (PARTITION BY case_id))::DATE AS s,
    date_trunc('month', max(event_timestamp) OVER (PARTITION BY case_id))::DATE AS e
  FROM event_log
),
months AS (
  SELECT region, s, e, unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM spans
)
SELECT month, region AS sezione_regionale, count(*) AS running, count(*) FILTER (month = s) AS started, count(*) FILTER (month = e) AS ended
FROM months GROUP BY ALL
