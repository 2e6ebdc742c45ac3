-- uses: event_log
SELECT case_id FROM event_log
