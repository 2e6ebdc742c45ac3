SELECT date_trunc('month', first_t)::DATE AS month, count(*) AS tenders FROM (
  SELECT cig, min((CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END)) AS first_t FROM tender_notices GROUP BY cig
) WHERE first_t IS NOT NULL GROUP BY 1
