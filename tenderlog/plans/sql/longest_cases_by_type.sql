-- uses: event_log, listed_log, listed_durations
WITH d AS (
  SELECT DISTINCT l.case_id, l.oggetto_principale_contratto, u.units / 30.0 AS duration_months
  FROM listed_log l JOIN listed_units u USING (case_id) WHERE l.oggetto_principale_contratto IS NOT NULL
)
SELECT oggetto_principale_contratto, rank_no::INTEGER AS rank_no, case_id, duration_months FROM (
  SELECT *, row_number() OVER (PARTITION BY oggetto_principale_contratto ORDER BY duration_months DESC, case_id) AS rank_no FROM d
) WHERE rank_no <= 10
