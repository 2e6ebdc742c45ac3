-- uses: event_log
WITH l AS (SELECT DISTINCT cig_ted AS id FROM ted_matches),
g AS (SELECT DISTINCT case_id AS id FROM event_log)
SELECT
  (SELECT count(*) FROM l) AS listed_ids,
  (SELECT count(*) FROM l WHERE id IN (SELECT id FROM g)) AS listed_in_log,
  (SELECT count(*) FROM l WHERE id NOT IN (SELECT id FROM g)) AS listed_not_in_log,
  (SELECT count(*) FROM g) AS log_cases,
  (SELECT count(*) FROM g WHERE id NOT IN (SELECT id FROM l)) AS log_cases_not_listed
