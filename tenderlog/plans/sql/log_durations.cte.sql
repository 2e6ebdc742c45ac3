-- Per case of the stage-one log: bounds and duration in thirtieths of a month (whole months * 30 + whole days).
log_rows AS (SELECT DISTINCT * FROM event_log),
log_bounds AS (
  SELECT case_id, min(event_timestamp) AS s, max(event_timestamp) AS e
  FROM log_rows WHERE case_id IS NOT NULL GROUP BY case_id
),
log_m0 AS (
  SELECT *, ((year(e) - year(s)) * 12 + month(e) - month(s))::INTEGER AS m0 FROM log_bounds
),
log_m AS (
  SELECT *, m0 - (s + to_months(m0) > e)::INTEGER AS m FROM log_m0
),
log_units AS (
  SELECT case_id, s, e, m * 30 + (epoch_us(e) - epoch_us(s + to_months(m))) // 86400000000 AS units FROM log_m
)
