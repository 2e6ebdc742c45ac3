-- Delivered rows repeating an earlier identical row, per table.
SELECT 'tender_notices' AS table_name, (SELECT count(*) FROM tender_notices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_notices)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM tender_notices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_notices)))::DOUBLE / nullif((SELECT count(*) FROM tender_notices), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'awards' AS table_name, (SELECT count(*) FROM awards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM awards)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM awards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM awards)))::DOUBLE / nullif((SELECT count(*) FROM awards), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'publications' AS table_name, (SELECT count(*) FROM publications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM publications)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM publications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM publications)))::DOUBLE / nullif((SELECT count(*) FROM publications), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'contract_starts' AS table_name, (SELECT count(*) FROM contract_starts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_starts)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM contract_starts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_starts)))::DOUBLE / nullif((SELECT count(*) FROM contract_starts), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'progress_states' AS table_name, (SELECT count(*) FROM progress_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM progress_states)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM progress_states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM progress_states)))::DOUBLE / nullif((SELECT count(*) FROM progress_states), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'suspensions' AS table_name, (SELECT count(*) FROM suspensions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM suspensions)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM suspensions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM suspensions)))::DOUBLE / nullif((SELECT count(*) FROM suspensions), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'variants' AS table_name, (SELECT count(*) FROM variants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM variants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM variants)))::DOUBLE / nullif((SELECT count(*) FROM variants), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'subcontracts' AS table_name, (SELECT count(*) FROM subcontracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subcontracts)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM subcontracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subcontracts)))::DOUBLE / nullif((SELECT count(*) FROM subcontracts), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'contract_ends' AS table_name, (SELECT count(*) FROM contract_ends) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_ends)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM contract_ends) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_ends)))::DOUBLE / nullif((SELECT count(*) FROM contract_ends), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'contracting_authorities' AS table_name, (SELECT count(*) FROM contracting_authorities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contracting_authorities)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM contracting_authorities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contracting_authorities)))::DOUBLE / nullif((SELECT count(*) FROM contracting_authorities), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'ted_matches' AS table_name, (SELECT count(*) FROM ted_matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ted_matches)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM ted_matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ted_matches)))::DOUBLE / nullif((SELECT count(*) FROM ted_matches), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
UNION ALL
SELECT 'csv_exports' AS table_name, (SELECT count(*) FROM csv_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM csv_exports)) AS duplicated_rows, coalesce(round_even(((SELECT count(*) FROM csv_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM csv_exports)))::DOUBLE / nullif((SELECT count(*) FROM csv_exports), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc
