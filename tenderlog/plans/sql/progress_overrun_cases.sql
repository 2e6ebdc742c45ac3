-- uses: event_log, first_rows
WITH p AS (
  SELECT cig AS case_id, sum(importo_sal) AS total_importo_sal FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM progress_states) GROUP BY cig
)
SELECT f.case_id, f.importo_lotto, p.total_importo_sal, p.total_importo_sal / f.importo_lotto AS ratio
FROM first_rows f JOIN p USING (case_id)
WHERE f.importo_lotto IS NOT NULL AND p.total_importo_sal IS NOT NULL AND f.importo_lotto > 0 AND p.total_importo_sal > f.importo_lotto
