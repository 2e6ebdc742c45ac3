WITH added AS (
  SELECT 'tender_notices' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM tender_notices) GROUP BY ALL
  UNION ALL SELECT 'publications' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM publications) GROUP BY ALL
  UNION ALL SELECT 'awards' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM awards) GROUP BY ALL
  UNION ALL SELECT 'contract_starts' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM contract_starts) GROUP BY ALL
  UNION ALL SELECT 'subcontracts' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM subcontracts) GROUP BY ALL
  UNION ALL SELECT 'progress_states' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM progress_states) GROUP BY ALL
  UNION ALL SELECT 'suspensions' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM suspensions) GROUP BY ALL
  UNION ALL SELECT 'variants' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM variants) GROUP BY ALL
  UNION ALL SELECT 'contract_ends' AS table_name, year(data_inserimento)::INTEGER AS delivery_year, count(*) AS new_records FROM (SELECT DISTINCT * FROM contract_ends) GROUP BY ALL
)
SELECT *, sum(new_records) OVER (PARTITION BY table_name ORDER BY delivery_year)::BIGINT AS records FROM added
