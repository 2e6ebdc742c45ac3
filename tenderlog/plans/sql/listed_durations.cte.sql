-- Per listed case: bounds and duration in thirtieths of a month (whole months * 30 + whole days).
listed_bounds AS (
  SELECT case_id, min(event_timestamp) AS s, max(event_timestamp) AS e
  FROM listed_log WHERE case_id IS NOT NULL GROUP BY case_id
),
listed_m0 AS (
  SELECT *, ((year(e) - year(s)) * 12 + month(e) - month(s))::INTEGER AS m0 FROM listed_bounds
),
listed_m AS (
  SELECT *, m0 - (s + to_months(m0) > e)::INTEGER AS m FROM listed_m0
),
listed_units AS (
  SELECT case_id, s, e, m * 30 + (epoch_us(e) - epoch_us(s + to_months(m))) // 86400000000 AS units FROM listed_m
)
