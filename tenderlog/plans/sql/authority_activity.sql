-- uses: event_log
SELECT n.cf_amministrazione_appaltante, a.denominazione, a.natura_giuridica_codice, n.notices, n.cases, n.amount_sum
FROM (
  SELECT cf_amministrazione_appaltante, count(*) AS notices, count(DISTINCT cig) AS cases, sum(importo_lotto) AS amount_sum
  FROM cohort_notices GROUP BY cf_amministrazione_appaltante
) n LEFT JOIN contracting_authorities a ON a.cf_amministrazione_appaltante = n.cf_amministrazione_appaltante
