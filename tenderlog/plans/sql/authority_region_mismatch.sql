-- uses: event_log
SELECT n.cig, n.cf_amministrazione_appaltante, n.sezione_regionale AS notice_region,
  replace(replace(replace(a.sezione_regionale, 'SEZIONE REGIONALE  ', ''), 'SEZIONE REGIONALE ', ''), 'PROVINCIA AUTONOMA DI', 'PA') AS authority_region
FROM clean_notices n JOIN contracting_authorities a ON n.cf_amministrazione_appaltante = a.cf_amministrazione_appaltante
WHERE n.sezione_regionale IS NOT NULL AND a.sezione_regionale IS NOT NULL
  AND n.sezione_regionale <> replace(replace(replace(a.sezione_regionale, 'SEZIONE REGIONALE  ', ''), 'SEZIONE REGIONALE ', ''), 'PROVINCIA AUTONOMA DI', 'PA')
