-- uses: event_log, listed_log, listed_durations
SELECT DISTINCT l.case_id, l.oggetto_principale_contratto, u.units / 30.0 AS duration_months
FROM listed_log l JOIN listed_units u USING (case_id)
WHERE l.oggetto_principale_contratto IS NOT NULL
