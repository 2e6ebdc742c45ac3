-- uses: event_log, listed_log, listed_durations
WITH d AS (
  SELECT DISTINCT l.case_id, l.sezione_regionale, u.units FROM listed_log l JOIN listed_units u USING (case_id) WHERE l.sezione_regionale IS NOT NULL
)
SELECT sezione_regionale, count(*) AS cases,
  round_even(sum(units) / count(*) / 30.0 * 100, 0) / 100 AS mean_duration,
  round_even(quantile_cont(units, 0.5) / 30.0 * 100, 0) / 100 AS median_duration,
  round_even(stddev_samp(units) / 30.0 * 100, 0) / 100 AS std_dev_duration
FROM d GROUP BY sezione_regionale
