-- Stage two: distinct log rows whose case id is listed exactly.
listed_log AS (
  SELECT DISTINCT * FROM event_log WHERE case_id IN (SELECT cig_ted FROM ted_matches)
)
