-- uses: event_log
SELECT sezione_regionale, count(DISTINCT case_id)::DOUBLE AS approx_cases FROM event_log WHERE sezione_regionale IS NOT NULL GROUP BY 1
