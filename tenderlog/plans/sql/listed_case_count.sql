-- uses: event_log, listed_log
SELECT count(*) AS rows_num, count(DISTINCT case_id) AS cases FROM listed_log
