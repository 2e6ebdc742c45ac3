-- uses: event_log, listed_log
SELECT sezione_regionale, count(*) AS rows, count(DISTINCT case_id) AS cases,
  coalesce(sezione_regionale IN ('LOMBARDIA', 'PIEMONTE', 'LAZIO', 'SICILIA', 'VENETO', 'TOSCANA', 'EMILIA ROMAGNA', 'CAMPANIA', 'PUGLIA', 'SARDEGNA', 'LIGURIA', 'CALABRIA', 'MARCHE', 'ABRUZZO', 'FRIULI VENEZIA GIULIA', 'UMBRIA', 'BASILICATA', 'PROVINCIA AUTONOMA DI BOLZANO', 'PROVINCIA AUTONOMA DI TRENTO', 'VALLE D''AOSTA', 'MOLISE', ' PROVINCIA AUTONOMA DI BOLZANO'), false) AS in_allow_list
FROM listed_log GROUP BY sezione_regionale
