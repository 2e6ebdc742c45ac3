-- uses: event_log
SELECT DISTINCT * FROM event_log
