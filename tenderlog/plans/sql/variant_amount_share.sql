-- uses: event_log, first_rows
WITH v AS (
  SELECT cig AS case_id, count(*) AS variants, sum(importo_variante) AS total_importo_variante
  FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM variants) GROUP BY cig
)
SELECT f.case_id, f.importo_lotto, v.variants, v.total_importo_variante,
  CASE WHEN f.importo_lotto > 0 THEN v.total_importo_variante / f.importo_lotto END AS share
FROM first_rows f JOIN v USING (case_id)
