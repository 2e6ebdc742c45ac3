SELECT oggetto_principale_contratto AS raw_value,
  replace(replace(replace(oggetto_principale_contratto, 'FORNITURE', 'U'), 'SERVIZI', 'S'), 'LAVORI', 'W') AS recoded,
  count(*) AS notices
FROM (SELECT DISTINCT * FROM tender_notices) GROUP BY oggetto_principale_contratto
