-- uses: event_log
SELECT case_id, max(case_len) AS case_len, count(*) AS log_rows FROM event_log GROUP BY case_id
