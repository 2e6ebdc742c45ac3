-- uses: event_log, listed_log
WITH splits AS (
SELECT oggetto_principale_contratto AS threshold_label,
  CASE WHEN importo_lotto > (CASE oggetto_principale_contratto WHEN 'W' THEN 5382000.0 ELSE 215000.0 END) THEN 'above' ELSE 'below' END AS side, l.*
FROM listed_log l
WHERE oggetto_principale_contratto IN ('W', 'S', 'U') AND sezione_regionale IN ('LOMBARDIA', 'PIEMONTE', 'LAZIO', 'SICILIA', 'VENETO', 'TOSCANA', 'EMILIA ROMAGNA', 'CAMPANIA', 'PUGLIA', 'SARDEGNA', 'LIGURIA', 'CALABRIA', 'MARCHE', 'ABRUZZO', 'FRIULI VENEZIA GIULIA', 'UMBRIA', 'BASILICATA', 'PROVINCIA AUTONOMA DI BOLZANO', 'PROVINCIA AUTONOMA DI TRENTO', 'VALLE D''AOSTA', 'MOLISE', ' PROVINCIA AUTONOMA DI BOLZANO') AND importo_lotto IS NOT NULL AND NOT isnan(importo_lotto)
),
steps AS (
  SELECT threshold_label, side, case_id, event_name,
    lead(event_name) OVER w AS next_event,
    epoch_us(lead(event_timestamp) OVER w - event_timestamp) / 86400e6 AS days
  FROM splits WINDOW w AS (PARTITION BY threshold_label, side, case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST)
),
sizes AS (
  SELECT threshold_label, count(DISTINCT case_id) FILTER (side = 'above') AS above, count(DISTINCT case_id) FILTER (side = 'below') AS below
  FROM splits GROUP BY ALL
)
SELECT threshold_label, event_name, next_event,
  count(DISTINCT case_id) FILTER (side = 'above') AS cases_above,
  count(DISTINCT case_id) FILTER (side = 'below') AS cases_below,
  count(DISTINCT case_id) FILTER (side = 'above') / nullif(any_value(above), 0) AS share_above,
  count(DISTINCT case_id) FILTER (side = 'below') / nullif(any_value(below), 0) AS share_below,
  median(days) FILTER (side = 'above') AS median_days_above,
  median(days) FILTER (side = 'below') AS median_days_below
FROM steps JOIN sizes USING (threshold_label) WHERE next_event IS NOT NULL GROUP BY ALL
