-- uses: event_log
WITH t AS (
  SELECT case_id, event_name AS e, row_number() OVER (PARTITION BY case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name)) AS i FROM event_log
),
n AS (SELECT e, count(*) AS n FROM t GROUP BY e),
steps AS (SELECT e AS a, lead(e) OVER w AS b, lead(e, 2) OVER w AS c FROM t WINDOW w AS (PARTITION BY case_id ORDER BY i)),
-- Of each activity's rows: the next row of the same activity.
spans AS (SELECT case_id, e, i, coalesce(lead(i) OVER (PARTITION BY case_id, e ORDER BY i), 9223372036854775807) AS again FROM t),
found AS (
  SELECT 'direct' AS relation, a, b, count(*) AS n FROM steps WHERE b IS NOT NULL GROUP BY a, b
  UNION ALL SELECT 'loop', a, b, count(*) FROM steps WHERE a = c AND a <> b GROUP BY a, b
  UNION ALL SELECT 'distant', s.e, t.e, count(DISTINCT (s.case_id, s.i)) FROM spans s JOIN t ON t.case_id = s.case_id AND t.i > s.i AND t.i < s.again
  WHERE s.e <> t.e GROUP BY s.e, t.e
)
SELECT f.relation, f.a AS from_event, f.b AS to_event, f.n AS occurrences,
  CASE WHEN f.relation = 'distant' THEN (2 * f.n - abs(na.n - nb.n)) / (na.n + nb.n + 1)
    WHEN f.a = f.b THEN f.n / (f.n + 1)
    WHEN f.relation = 'loop' THEN (f.n + coalesce(r.n, 0)) / (f.n + coalesce(r.n, 0) + 1)
    ELSE (f.n - coalesce(r.n, 0)) / (f.n + coalesce(r.n, 0) + 1) END AS score
FROM found f LEFT JOIN found r ON r.relation = f.relation AND r.a = f.b AND r.b = f.a
JOIN n na ON na.e = f.a JOIN n nb ON nb.e = f.b
