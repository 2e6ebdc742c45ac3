-- uses: event_log, listed_log
SELECT case_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time
FROM listed_log WHERE case_id IS NOT NULL GROUP BY case_id
