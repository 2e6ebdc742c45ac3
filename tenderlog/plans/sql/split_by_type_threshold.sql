-- uses: event_log, listed_log
SELECT oggetto_principale_contratto AS threshold_label,
  CASE WHEN importo_lotto > (CASE oggetto_principale_contratto WHEN 'W' THEN 5382000.0 ELSE 215000.0 END) THEN 'above' ELSE 'below' END AS side, l.*
FROM listed_log l
WHERE oggetto_principale_contratto IN ('W', 'S', 'U') AND sezione_regionale IN ('LOMBARDIA', 'PIEMONTE', 'LAZIO', 'SICILIA', 'VENETO', 'TOSCANA', 'EMILIA ROMAGNA', 'CAMPANIA', 'PUGLIA', 'SARDEGNA', 'LIGURIA', 'CALABRIA', 'MARCHE', 'ABRUZZO', 'FRIULI VENEZIA GIULIA', 'UMBRIA', 'BASILICATA', 'PROVINCIA AUTONOMA DI BOLZANO', 'PROVINCIA AUTONOMA DI TRENTO', 'VALLE D''AOSTA', 'MOLISE', ' PROVINCIA AUTONOMA DI BOLZANO') AND importo_lotto IS NOT NULL AND NOT isnan(importo_lotto)
