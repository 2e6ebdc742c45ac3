-- uses: event_log
WITH lots AS (
  SELECT cf_amministrazione_appaltante, oggetto_principale_contratto, cpv_division, cig,
    min(CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) AS published,
    max(importo_lotto) AS importo_lotto
  FROM cohort_notices
  WHERE cf_amministrazione_appaltante IS NOT NULL AND oggetto_principale_contratto IN ('W', 'S', 'U') AND cpv_division IS NOT NULL AND cig IS NOT NULL
  GROUP BY ALL
),
small AS (
  SELECT *, CASE oggetto_principale_contratto WHEN 'W' THEN 5382000.0 ELSE 215000.0 END AS threshold
  FROM lots WHERE published IS NOT NULL AND importo_lotto <= threshold
)
SELECT * EXCLUDE (threshold) FROM (
  SELECT *, count(*) OVER w AS window_lots, sum(importo_lotto) OVER w AS window_amount
  FROM small
  WINDOW w AS (PARTITION BY cf_amministrazione_appaltante, oggetto_principale_contratto, cpv_division ORDER BY published
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW)
) WHERE window_amount > threshold
