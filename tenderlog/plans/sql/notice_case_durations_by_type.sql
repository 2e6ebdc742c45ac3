-- uses: event_log, log_durations
WITH d AS (
  SELECT DISTINCT l.case_id, l.oggetto_principale_contratto, u.units FROM log_rows l JOIN log_units u USING (case_id) WHERE l.oggetto_principale_contratto IS NOT NULL
)
SELECT oggetto_principale_contratto, count(*) AS case_len,
  round_even(sum(units) / count(*) / 30.0 * 100, 0) / 100 AS mean_duration,
  round_even(quantile_cont(units, 0.5) / 30.0 * 100, 0) / 100 AS median_duration,
  round_even(stddev_samp(units) / 30.0 * 100, 0) / 100 AS std_dev_duration
FROM d GROUP BY oggetto_principale_contratto
