-- uses: event_log
SELECT DISTINCT case_id,
  min(event_timestamp) OVER (PARTITION BY case_id) AS first_event_timestamp,
  first_value(oggetto_principale_contratto IGNORE NULLS) OVER w AS oggetto_principale_contratto,
  first_value(accordo_quadro IGNORE NULLS) OVER w AS accordo_quadro,
  first_value(importo_lotto IGNORE NULLS) OVER w AS importo_lotto,
  first_value(cpv_division IGNORE NULLS) OVER w AS cpv_division,
  first_value(sezione_regionale IGNORE NULLS) OVER w AS sezione_regionale,
  first_value(cod_tipo_scelta_contraente IGNORE NULLS) OVER w AS cod_tipo_scelta_contraente,
  first_value(cod_modalita_realizzazione IGNORE NULLS) OVER w AS cod_modalita_realizzazione
FROM kept_events
WINDOW w AS (PARTITION BY case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
