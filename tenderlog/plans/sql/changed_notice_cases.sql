-- uses: event_log
WITH c AS (
  SELECT DISTINCT cig, oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione FROM clean_notices
),
g AS (
  SELECT cig, count(*) AS versions,
    count(DISTINCT row(oggetto_principale_contratto)) AS d0, count(DISTINCT row(accordo_quadro)) AS d1,
    count(DISTINCT row(importo_lotto)) AS d2, count(DISTINCT row(cpv_division)) AS d3,
    count(DISTINCT row(sezione_regionale)) AS d4, count(DISTINCT row(cod_tipo_scelta_contraente)) AS d5,
    count(DISTINCT row(cod_modalita_realizzazione)) AS d6
  FROM c GROUP BY cig
)
SELECT cig, versions, list_filter([
  CASE WHEN d0 > 1 THEN 'oggetto_principale_contratto' END, CASE WHEN d1 > 1 THEN 'accordo_quadro' END,
  CASE WHEN d2 > 1 THEN 'importo_lotto' END, CASE WHEN d3 > 1 THEN 'cpv_division' END,
  CASE WHEN d4 > 1 THEN 'sezione_regionale' END, CASE WHEN d5 > 1 THEN 'cod_tipo_scelta_contraente' END,
  CASE WHEN d6 > 1 THEN 'cod_modalita_realizzazione' END], lambda x: x IS NOT NULL) AS changed
FROM g WHERE versions >= 2
