-- uses: event_log
SELECT DISTINCT cig FROM cohort_notices
