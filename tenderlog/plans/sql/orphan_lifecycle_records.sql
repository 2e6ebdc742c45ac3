-- Distinct lifecycle rows whose tender has no notice, per table.
SELECT 'awards' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM awards)
UNION ALL
SELECT 'publications' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'contract_starts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM contract_starts)
UNION ALL
SELECT 'progress_states' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM progress_states)
UNION ALL
SELECT 'suspensions' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'variants' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM variants)
UNION ALL
SELECT 'subcontracts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM subcontracts)
UNION ALL
SELECT 'contract_ends' AS table_name, count(*) AS rows, count(*) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_rows, count(DISTINCT cig) FILTER (WHERE cig NOT IN (SELECT cig FROM tender_notices)) AS orphan_cases FROM (SELECT DISTINCT * FROM contract_ends)
