-- uses: event_log
SELECT event_name, count(*) AS events, count(DISTINCT case_id) AS cases, min(event_timestamp) AS first_time, max(event_timestamp) AS last_time
FROM event_log GROUP BY event_name
