WITH c AS (
  SELECT cig, (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END) AS s, (CASE WHEN regexp_full_match(data_termine_contrattuale, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_termine_contrattuale, '%Y-%m-%d %H:%M:%S'), try_strptime(data_termine_contrattuale, '%Y-%m-%d')) END) AS e FROM (SELECT DISTINCT * FROM contract_starts)
),
q AS (SELECT * FROM c WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
m0 AS (SELECT *, ((year(e) - year(s)) * 12 + month(e) - month(s))::INTEGER AS m0 FROM q),
m AS (SELECT *, m0 - (s + to_months(m0) > e)::INTEGER AS m FROM m0)
SELECT cig, s AS start_time, e AS end_time, (m * 30 + (epoch_us(e) - epoch_us(s + to_months(m))) // 86400000000) / 30.0 AS planned_months FROM m
