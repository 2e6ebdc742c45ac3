WITH s AS (
  SELECT cig, (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) AS s, (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) AS r, data_ripresa AS raw_r
  FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM suspensions)
)
SELECT cig, count(*) AS suspensions, count(*) FILTER (WHERE raw_r IS NULL) AS open_suspensions,
  count(*) FILTER (WHERE raw_r IS NOT NULL AND (r IS NULL OR r < s)) AS inconsistent,
  coalesce(sum(trunc((epoch_us(r) - epoch_us(s)) / 86400000000.0)) FILTER (WHERE r IS NOT NULL AND r >= s), 0)::BIGINT AS suspended_days
FROM s WHERE s IS NOT NULL GROUP BY cig
