-- uses: event_log, first_rows
SELECT year(event_timestamp)::INTEGER AS year, oggetto_principale_contratto, count(*) AS cases,
  sum(importo_lotto) AS amount_sum, max(importo_lotto) AS amount_max
FROM first_rows GROUP BY 1, 2
