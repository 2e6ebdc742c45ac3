-- uses: event_log
SELECT cig, data_pubblicazione, settore, cig_accordo_quadro, cod_tipo_scelta_contraente, tipo_scelta_contraente,
  cod_modalita_realizzazione, modalita_realizzazione, anno_pubblicazione, cod_cpv, sezione_regionale,
  oggetto_principale_contratto, importo_lotto, stato, flag_prevalente, cf_amministrazione_appaltante, oggetto_lotto,
  data_inserimento, cpv_division, accordo_quadro
FROM clean_notices
