-- uses: event_log
SELECT DISTINCT case_id FROM event_log
