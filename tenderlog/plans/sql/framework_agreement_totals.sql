-- uses: event_log, framework_chains
SELECT r.root_cig, count(DISTINCT r.cig) AS lots, max(r.depth) AS max_depth, sum(a.amount) AS amount_sum
FROM roots r LEFT JOIN (SELECT cig, max(importo_lotto) AS amount FROM clean_notices GROUP BY cig) a USING (cig)
WHERE r.root_cig IS NOT NULL
GROUP BY r.root_cig
