-- uses: event_log
WITH m AS (
  SELECT case_id, event_name, min(event_timestamp) AS t FROM event_log GROUP BY 1, 2
),
r AS (
  SELECT * FROM (VALUES ('AWARDS', 'CONTRACT_START'), ('CONTRACT_START', 'CONTRACT_END'), ('CONTRACT_END', 'TESTING'),
    ('SUSPENSIONS', 'REPRISE'), ('CONTRACT_START', 'PROGRESS_STATES')) r(first_activity, second_activity)
)
SELECT a.case_id, r.first_activity, r.second_activity, a.t AS first_time, b.t AS second_time
FROM r JOIN m a ON a.event_name = r.first_activity JOIN m b ON b.event_name = r.second_activity AND b.case_id = a.case_id
WHERE b.t < a.t
