-- uses: event_log
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS n, count(*) OVER (PARTITION BY case_id) AS rows_num FROM event_log
),
money AS (
  SELECT cig, 'a' AS kind, nullif(importo_aggiudicazione, 'NaN'::DOUBLE) AS amount FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM awards)
  UNION ALL SELECT cig, 'p', nullif(importo_sal, 'NaN'::DOUBLE) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM progress_states)
  UNION ALL SELECT cig, 'v', nullif(importo_variante, 'NaN'::DOUBLE) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM variants)
  UNION ALL SELECT cig, 's', nullif(importo_subappalto, 'NaN'::DOUBLE) FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM subcontracts)
)
SELECT case_id,
  max(oggetto_principale_contratto) FILTER (n = rows_num) AS oggetto_principale_contratto,
  max(sezione_regionale) FILTER (n = rows_num) AS sezione_regionale,
  max(importo_lotto) FILTER (n = rows_num) AS importo_lotto,
  coalesce((SELECT list_sort(list(DISTINCT cf_amministrazione_appaltante) FILTER (cf_amministrazione_appaltante IS NOT NULL)) FROM tender_notices t WHERE t.cig = case_id), []) AS authorities,
  min(event_timestamp) FILTER (event_name = 'TENDER_NOTICE') AS noticed,
  min(event_timestamp) FILTER (event_name = 'AWARDS') AS awarded,
  min(event_timestamp) FILTER (event_name = 'CONTRACT_START') AS signed,
  max(event_timestamp) FILTER (event_name = 'CONTRACT_END') AS completed,
  max(event_timestamp) FILTER (event_name = 'TESTING') AS tested,
  (SELECT sum(amount) FROM money m WHERE m.cig = case_id AND kind = 'a') AS awarded_amount,
  (SELECT sum(amount) FROM money m WHERE m.cig = case_id AND kind = 'p') AS progress_amount,
  (SELECT sum(amount) FROM money m WHERE m.cig = case_id AND kind = 'v') AS variant_amount,
  (SELECT sum(amount) FROM money m WHERE m.cig = case_id AND kind = 's') AS subcontract_amount
FROM ranked GROUP BY case_id
