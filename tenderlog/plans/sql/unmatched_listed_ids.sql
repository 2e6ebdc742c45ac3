-- uses: event_log
SELECT cig_ted, count(*) AS occurrences,
  cig_ted IN (SELECT cig FROM tender_notices) AS in_notices,
  count(DISTINCT ted_doc) AS ted_docs
FROM ted_matches
WHERE cig_ted NOT IN (SELECT case_id FROM event_log)
GROUP BY cig_ted
