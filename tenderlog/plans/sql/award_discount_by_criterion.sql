SELECT criterio_aggiudicazione, count(*) AS awards, avg(ribasso_aggiudicazione) AS mean_discount,
  quantile_cont(numero_offerte_ammesse, 0.5)::DOUBLE AS median_offers
FROM (SELECT DISTINCT * EXCLUDE (data_inserimento) FROM awards) GROUP BY criterio_aggiudicazione
