SELECT cig, count(*) AS statements, max(numero_sal) AS last_numero_sal, max((CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END)) AS last_sal_date,
  sum(importo_sal) AS total_importo_sal
FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM progress_states) GROUP BY cig
