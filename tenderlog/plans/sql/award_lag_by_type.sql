-- uses: event_log, first_rows
WITH c AS (
  SELECT f.case_id, f.oggetto_principale_contratto, b.s, b.a FROM first_rows f JOIN (
    SELECT case_id, min(event_timestamp) AS s, min(event_timestamp) FILTER (WHERE event_name = 'AWARDS') AS a FROM event_log GROUP BY case_id
  ) b USING (case_id) WHERE b.a IS NOT NULL AND f.oggetto_principale_contratto IS NOT NULL
),
m0 AS (SELECT *, ((year(a) - year(s)) * 12 + month(a) - month(s))::INTEGER AS m0 FROM c),
m AS (SELECT *, m0 - (s + to_months(m0) > a)::INTEGER AS m FROM m0),
u AS (SELECT *, m * 30 + (epoch_us(a) - epoch_us(s + to_months(m))) // 86400000000 AS units FROM m)
SELECT oggetto_principale_contratto, count(*) AS cases, sum(units) / count(*) / 30.0 AS mean_lag,
  quantile_cont(units, 0.5) / 30.0 AS median_lag, max(units) / 30.0 AS max_lag
FROM u GROUP BY 1
