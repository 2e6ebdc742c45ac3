-- uses: event_log
SELECT * FROM event_log
