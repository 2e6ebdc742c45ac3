-- uses: event_log
WITH v AS (
  SELECT case_id, list(event_name ORDER BY event_timestamp, list_position(['TENDER_NOTICE', 'PUBLICATIONS-EU', 'PUBLICATIONS-IT', 'AWARDS', 'CONTRACT_START', 'SUBCONTRACTS', 'PROGRESS_STATES', 'SUSPENSIONS', 'REPRISE', 'VARIANTS', 'CONTRACT_END', 'TESTING'], event_name), event_name, oggetto_principale_contratto NULLS LAST, accordo_quadro NULLS LAST, importo_lotto NULLS LAST, cpv_division NULLS LAST, sezione_regionale NULLS LAST, cod_tipo_scelta_contraente NULLS LAST, cod_modalita_realizzazione NULLS LAST) AS variant FROM event_log GROUP BY case_id
)
SELECT variant, count(*) AS cases, len(variant)::INTEGER AS variant_length FROM v GROUP BY variant
