SELECT cod_categoria, count(*) AS authorisations, count(DISTINCT cig) AS cases, sum(importo_subappalto) AS amount_sum,
  count(DISTINCT cf_subappaltatore) AS subcontractors
FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM subcontracts) GROUP BY cod_categoria
