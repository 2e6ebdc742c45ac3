-- uses: event_log
WITH s AS (
  SELECT case_id, event_name, lead(event_name) OVER (PARTITION BY case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS to_event FROM event_log
)
SELECT event_name AS from_event, to_event, count(*) AS transitions, count(DISTINCT case_id) AS cases
FROM s WHERE to_event IS NOT NULL GROUP BY 1, 2
