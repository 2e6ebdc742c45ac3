-- Row and column counts of every delivered table.
SELECT 'tender_notices' AS table_name, count(*) AS rows_num, 18::BIGINT AS cols_num FROM tender_notices
UNION ALL
SELECT 'awards' AS table_name, count(*) AS rows_num, 8::BIGINT AS cols_num FROM awards
UNION ALL
SELECT 'publications' AS table_name, count(*) AS rows_num, 5::BIGINT AS cols_num FROM publications
UNION ALL
SELECT 'contract_starts' AS table_name, count(*) AS rows_num, 5::BIGINT AS cols_num FROM contract_starts
UNION ALL
SELECT 'progress_states' AS table_name, count(*) AS rows_num, 5::BIGINT AS cols_num FROM progress_states
UNION ALL
SELECT 'suspensions' AS table_name, count(*) AS rows_num, 5::BIGINT AS cols_num FROM suspensions
UNION ALL
SELECT 'variants' AS table_name, count(*) AS rows_num, 6::BIGINT AS cols_num FROM variants
UNION ALL
SELECT 'subcontracts' AS table_name, count(*) AS rows_num, 7::BIGINT AS cols_num FROM subcontracts
UNION ALL
SELECT 'contract_ends' AS table_name, count(*) AS rows_num, 9::BIGINT AS cols_num FROM contract_ends
UNION ALL
SELECT 'contracting_authorities' AS table_name, count(*) AS rows_num, 6::BIGINT AS cols_num FROM contracting_authorities
UNION ALL
SELECT 'ted_matches' AS table_name, count(*) AS rows_num, 2::BIGINT AS cols_num FROM ted_matches
UNION ALL
SELECT 'csv_exports' AS table_name, count(*) AS rows_num, 2::BIGINT AS cols_num FROM csv_exports
