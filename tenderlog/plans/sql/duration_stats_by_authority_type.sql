-- uses: event_log, listed_log, listed_durations
WITH d AS (
  SELECT DISTINCT u.case_id, a.natura_giuridica_codice, u.units
  FROM listed_units u
  JOIN tender_notices n ON n.cig = u.case_id
  JOIN contracting_authorities a USING (cf_amministrazione_appaltante)
  WHERE a.natura_giuridica_codice IS NOT NULL
)
SELECT natura_giuridica_codice, count(*) AS cases,
  round_even(sum(units) / count(*) / 30.0 * 100, 0) / 100 AS mean_duration,
  round_even(quantile_cont(units, 0.5) / 30.0 * 100, 0) / 100 AS median_duration,
  round_even(stddev_samp(units) / 30.0 * 100, 0) / 100 AS std_dev_duration
FROM d GROUP BY natura_giuridica_codice
