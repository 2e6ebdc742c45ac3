-- Distinct rows of each event table with and without the load time.
SELECT 'tender_notices' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_notices)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM tender_notices)) AS b)
UNION ALL
SELECT 'awards' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM awards)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM awards)) AS b)
UNION ALL
SELECT 'publications' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM publications)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM publications)) AS b)
UNION ALL
SELECT 'contract_starts' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_starts)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM contract_starts)) AS b)
UNION ALL
SELECT 'progress_states' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM progress_states)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM progress_states)) AS b)
UNION ALL
SELECT 'suspensions' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM suspensions)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM suspensions)) AS b)
UNION ALL
SELECT 'variants' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM variants)) AS b)
UNION ALL
SELECT 'subcontracts' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM subcontracts)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM subcontracts)) AS b)
UNION ALL
SELECT 'contract_ends' AS table_name, a AS distinct_rows, b AS distinct_without_load_time, a - b AS reloaded_rows FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_ends)) AS a, (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM contract_ends)) AS b)
