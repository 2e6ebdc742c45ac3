-- uses: event_log, listed_log, listed_durations
WITH d AS (SELECT u.units / 30.0 AS x FROM listed_log l JOIN listed_units u USING (case_id))
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM d
