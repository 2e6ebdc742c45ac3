-- Parent of each lot, walked step by step until a root or a repeated lot.
parents AS (
  SELECT cig, min(cig_accordo_quadro) AS p FROM tender_notices
  WHERE cig_accordo_quadro IS NOT NULL AND cig_accordo_quadro <> cig GROUP BY cig
),
walk AS (
  WITH RECURSIVE w(start, cur, depth, path) AS (
    SELECT cig, p, 1, [cig] FROM parents
    UNION ALL
    SELECT w.start, pa.p, w.depth + 1, list_append(w.path, w.cur)
    FROM w JOIN parents pa ON pa.cig = w.cur
    WHERE NOT list_contains(w.path, w.cur)
  )
  SELECT * FROM w
),
chain_end AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path FROM walk GROUP BY start
),
roots AS (
  SELECT start AS cig,
    CASE WHEN list_contains(path, cur) THEN NULL ELSE cur END AS root_cig,
    CASE WHEN list_contains(path, cur) THEN NULL ELSE depth END::INTEGER AS depth,
    list_contains(path, cur) AS in_cycle
  FROM chain_end
)
