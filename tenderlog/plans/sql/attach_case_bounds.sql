-- uses: event_log, listed_log, listed_durations
SELECT l.*, u.s AS start_time, u.e AS end_time, u.units / 30.0 AS duration_months
FROM listed_log l JOIN listed_units u USING (case_id)
