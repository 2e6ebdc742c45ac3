-- uses: event_log, listed_log, listed_durations
SELECT count(*) AS cases, count(*) FILTER (WHERE units <= 0) AS nonpositive_cases,
  count(*) FILTER (WHERE units <= 0) > 0 AS any_nonpositive
FROM listed_units
