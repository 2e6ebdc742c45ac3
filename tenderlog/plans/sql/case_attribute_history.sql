-- uses: event_log
WITH v AS (
  SELECT DISTINCT cig,
    CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
      THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END AS published,
    oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale,
    cod_tipo_scelta_contraente, cod_modalita_realizzazione
  FROM clean_notices
),
r AS (
  SELECT *,
    row_number() OVER w AS version_no,
    lag(row(oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale,
      cod_tipo_scelta_contraente, cod_modalita_realizzazione)) OVER w AS p
  FROM v WHERE published IS NOT NULL
  WINDOW w AS (PARTITION BY cig ORDER BY published, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST,
    importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST,
    cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST)
)
SELECT cig, version_no::INTEGER AS version_no, published, oggetto_principale_contratto, accordo_quadro, importo_lotto,
  cpv_division, sezione_regionale, cod_tipo_scelta_contraente, cod_modalita_realizzazione,
  CASE WHEN p IS NULL THEN []::VARCHAR[] ELSE list_filter([
    CASE WHEN p[1] IS DISTINCT FROM oggetto_principale_contratto THEN 'oggetto_principale_contratto' END,
    CASE WHEN p[2] IS DISTINCT FROM accordo_quadro THEN 'accordo_quadro' END,
    CASE WHEN p[3] IS DISTINCT FROM importo_lotto THEN 'importo_lotto' END,
    CASE WHEN p[4] IS DISTINCT FROM cpv_division THEN 'cpv_division' END,
    CASE WHEN p[5] IS DISTINCT FROM sezione_regionale THEN 'sezione_regionale' END,
    CASE WHEN p[6] IS DISTINCT FROM cod_tipo_scelta_contraente THEN 'cod_tipo_scelta_contraente' END,
    CASE WHEN p[7] IS DISTINCT FROM cod_modalita_realizzazione THEN 'cod_modalita_realizzazione' END
  ], lambda x: x IS NOT NULL) END AS changed
FROM r
