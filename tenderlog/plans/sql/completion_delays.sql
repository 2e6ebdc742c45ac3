WITH p AS (SELECT cig, max((CASE WHEN regexp_full_match(data_termine_contrattuale, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_termine_contrattuale, '%Y-%m-%d %H:%M:%S'), try_strptime(data_termine_contrattuale, '%Y-%m-%d')) END)) AS planned_end FROM contract_starts GROUP BY cig),
c AS (SELECT cig, max((CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END)) AS completed FROM contract_ends GROUP BY cig),
ends AS (SELECT * FROM p JOIN c USING (cig) WHERE planned_end IS NOT NULL AND completed IS NOT NULL),
r AS (SELECT cig, (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) AS s, (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) AS e, data_ripresa IS NULL AS open FROM suspensions),
runs AS (SELECT cig, completed, s, CASE WHEN open THEN completed ELSE least(e, completed) END AS e FROM r JOIN ends USING (cig) WHERE s < completed AND (open OR e >= s)),
-- Between two neighbouring bounds a tender is suspended or not throughout.
bounds AS (SELECT cig, s AS t FROM runs UNION SELECT cig, e FROM runs),
parts AS (SELECT cig, t, lead(t) OVER (PARTITION BY cig ORDER BY t) AS u FROM bounds),
suspended AS (SELECT cig, sum(epoch_us(u) - epoch_us(t)) AS us FROM parts p WHERE EXISTS (SELECT 1 FROM runs r WHERE r.cig = p.cig AND r.s <= p.t AND r.e >= p.u) GROUP BY cig)
SELECT cig, planned_end, completed, (epoch_us(completed) - epoch_us(planned_end)) / 86400e6 AS delay_days, coalesce(us, 0) / 86400e6 AS suspended_days,
  (epoch_us(completed) - epoch_us(planned_end) - coalesce(us, 0)) / 86400e6 AS unexplained_days
FROM ends LEFT JOIN suspended USING (cig)
