SELECT sezione_regionale AS raw_value,
  replace(replace(replace(sezione_regionale, 'SEZIONE REGIONALE  ', ''), 'SEZIONE REGIONALE ', ''), 'PROVINCIA AUTONOMA DI', 'PA') AS cleaned,
  count(*) AS notices
FROM (SELECT DISTINCT * FROM tender_notices) GROUP BY sezione_regionale
