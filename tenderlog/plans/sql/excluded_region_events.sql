-- uses: event_log
SELECT case_id, count(*) FILTER (WHERE sezione_regionale = 'NON CLASSIFICATO') AS removed_rows, max(case_len) AS case_len,
  max(case_len) - count(*) FILTER (WHERE sezione_regionale = 'NON CLASSIFICATO') AS kept_rows
FROM filled_events GROUP BY case_id HAVING count(*) FILTER (WHERE sezione_regionale = 'NON CLASSIFICATO') > 0
