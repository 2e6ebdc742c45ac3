-- uses: event_log, listed_log
SELECT * FROM listed_log
