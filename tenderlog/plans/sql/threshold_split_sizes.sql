-- uses: event_log, listed_log
WITH s AS (
  SELECT t.label AS threshold_label, CASE WHEN importo_lotto > t.amount THEN 'above' ELSE 'below' END AS side, l.case_id
  FROM listed_log l, (VALUES ('LAVORI', 5382000.0::DOUBLE), ('SERVIZI', 215000.0::DOUBLE), ('FORNITURE', 215000.0::DOUBLE)) t(label, amount)
  WHERE sezione_regionale IN ('LOMBARDIA', 'PIEMONTE', 'LAZIO', 'SICILIA', 'VENETO', 'TOSCANA', 'EMILIA ROMAGNA', 'CAMPANIA', 'PUGLIA', 'SARDEGNA', 'LIGURIA', 'CALABRIA', 'MARCHE', 'ABRUZZO', 'FRIULI VENEZIA GIULIA', 'UMBRIA', 'BASILICATA', 'PROVINCIA AUTONOMA DI BOLZANO', 'PROVINCIA AUTONOMA DI TRENTO', 'VALLE D''AOSTA', 'MOLISE', ' PROVINCIA AUTONOMA DI BOLZANO') AND importo_lotto IS NOT NULL AND NOT isnan(importo_lotto)
)
SELECT p.threshold_label, p.side, count(s.case_id) AS rows_num, 11::BIGINT AS cols_num, count(DISTINCT s.case_id) AS cases
FROM (VALUES ('LAVORI', 'above'), ('LAVORI', 'below'), ('SERVIZI', 'above'), ('SERVIZI', 'below'), ('FORNITURE', 'above'), ('FORNITURE', 'below')) p(threshold_label, side)
LEFT JOIN s ON s.threshold_label = p.threshold_label AND s.side = p.side
GROUP BY p.threshold_label, p.side
