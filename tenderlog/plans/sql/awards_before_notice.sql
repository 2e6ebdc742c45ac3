-- uses: event_log
WITH n AS (
  SELECT cig,
    CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
      THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END AS t,
    oggetto_principale_contratto, accordo_quadro, importo_lotto, cpv_division, sezione_regionale,
    cod_tipo_scelta_contraente, cod_modalita_realizzazione
  FROM clean_notices
),
first_notice AS (
  SELECT cig, t AS first_notice, oggetto_principale_contratto FROM (
    SELECT *, row_number() OVER (PARTITION BY cig ORDER BY t, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST,
      importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST,
      cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS rn
    FROM n WHERE t IS NOT NULL
  ) WHERE rn = 1
),
first_award AS (
  SELECT cig, min(t) AS first_award FROM (
    SELECT cig, CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
      THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END AS t
    FROM (SELECT DISTINCT * FROM awards)
  ) WHERE t IS NOT NULL GROUP BY cig
)
SELECT * FROM (
  SELECT f.cig, f.oggetto_principale_contratto, f.first_notice, a.first_award,
    CASE WHEN a.first_award < f.first_notice THEN 'before'
         WHEN a.first_award::DATE = f.first_notice::DATE THEN 'same_day' END AS relation
  FROM first_notice f JOIN first_award a USING (cig)
) WHERE relation IS NOT NULL
