-- uses: event_log
-- Per table as loaded (distinct rows, notices cleaned): shape, duplicates and missing values.
SELECT 'tender_notices' AS file_name, count(*) AS rows_num, 20::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT cig, data_pubblicazione, settore, cig_accordo_quadro, cod_tipo_scelta_contraente, tipo_scelta_contraente, cod_modalita_realizzazione, modalita_realizzazione, anno_pubblicazione, cod_cpv, sezione_regionale, oggetto_principale_contratto, importo_lotto, stato, flag_prevalente, cf_amministrazione_appaltante, oggetto_lotto, data_inserimento, cpv_division, accordo_quadro FROM clean_notices))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT cig, data_pubblicazione, settore, cig_accordo_quadro, cod_tipo_scelta_contraente, tipo_scelta_contraente, cod_modalita_realizzazione, modalita_realizzazione, anno_pubblicazione, cod_cpv, sezione_regionale, oggetto_principale_contratto, importo_lotto, stato, flag_prevalente, cf_amministrazione_appaltante, oggetto_lotto, data_inserimento, cpv_division, accordo_quadro FROM clean_notices))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_pubblicazione', count(*) FILTER (WHERE data_pubblicazione IS NULL)), ('settore', count(*) FILTER (WHERE settore IS NULL)), ('cig_accordo_quadro', count(*) FILTER (WHERE cig_accordo_quadro IS NULL)), ('cod_tipo_scelta_contraente', count(*) FILTER (WHERE cod_tipo_scelta_contraente IS NULL)), ('tipo_scelta_contraente', count(*) FILTER (WHERE tipo_scelta_contraente IS NULL)), ('cod_modalita_realizzazione', count(*) FILTER (WHERE cod_modalita_realizzazione IS NULL)), ('modalita_realizzazione', count(*) FILTER (WHERE modalita_realizzazione IS NULL)), ('anno_pubblicazione', count(*) FILTER (WHERE anno_pubblicazione IS NULL)), ('cod_cpv', count(*) FILTER (WHERE cod_cpv IS NULL)), ('sezione_regionale', count(*) FILTER (WHERE sezione_regionale IS NULL)), ('oggetto_principale_contratto', count(*) FILTER (WHERE oggetto_principale_contratto IS NULL)), ('importo_lotto', count(*) FILTER (WHERE importo_lotto IS NULL OR isnan(importo_lotto))), ('stato', count(*) FILTER (WHERE stato IS NULL)), ('flag_prevalente', count(*) FILTER (WHERE flag_prevalente IS NULL)), ('cf_amministrazione_appaltante', count(*) FILTER (WHERE cf_amministrazione_appaltante IS NULL)), ('oggetto_lotto', count(*) FILTER (WHERE oggetto_lotto IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL)), ('cpv_division', count(*) FILTER (WHERE cpv_division IS NULL)), ('accordo_quadro', count(*) FILTER (WHERE accordo_quadro IS NULL))]) AS missing FROM (SELECT cig, data_pubblicazione, settore, cig_accordo_quadro, cod_tipo_scelta_contraente, tipo_scelta_contraente, cod_modalita_realizzazione, modalita_realizzazione, anno_pubblicazione, cod_cpv, sezione_regionale, oggetto_principale_contratto, importo_lotto, stato, flag_prevalente, cf_amministrazione_appaltante, oggetto_lotto, data_inserimento, cpv_division, accordo_quadro FROM clean_notices)
UNION ALL
SELECT 'awards' AS file_name, count(*) AS rows_num, 8::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM awards))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM awards))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('id_aggiudicazione', count(*) FILTER (WHERE id_aggiudicazione IS NULL)), ('data_aggiudicazione_definitiva', count(*) FILTER (WHERE data_aggiudicazione_definitiva IS NULL)), ('criterio_aggiudicazione', count(*) FILTER (WHERE criterio_aggiudicazione IS NULL)), ('importo_aggiudicazione', count(*) FILTER (WHERE importo_aggiudicazione IS NULL OR isnan(importo_aggiudicazione))), ('ribasso_aggiudicazione', count(*) FILTER (WHERE ribasso_aggiudicazione IS NULL OR isnan(ribasso_aggiudicazione))), ('numero_offerte_ammesse', count(*) FILTER (WHERE numero_offerte_ammesse IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM awards)
UNION ALL
SELECT 'publications' AS file_name, count(*) AS rows_num, 5::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM publications))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM publications))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_guce', count(*) FILTER (WHERE data_guce IS NULL)), ('data_guri', count(*) FILTER (WHERE data_guri IS NULL)), ('data_albo', count(*) FILTER (WHERE data_albo IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'contract_starts' AS file_name, count(*) AS rows_num, 5::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contract_starts))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contract_starts))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_stipula_contratto', count(*) FILTER (WHERE data_stipula_contratto IS NULL)), ('data_inizio_effettiva', count(*) FILTER (WHERE data_inizio_effettiva IS NULL)), ('data_termine_contrattuale', count(*) FILTER (WHERE data_termine_contrattuale IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM contract_starts)
UNION ALL
SELECT 'progress_states' AS file_name, count(*) AS rows_num, 5::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM progress_states))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM progress_states))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('numero_sal', count(*) FILTER (WHERE numero_sal IS NULL)), ('data_emissione_sal', count(*) FILTER (WHERE data_emissione_sal IS NULL)), ('importo_sal', count(*) FILTER (WHERE importo_sal IS NULL OR isnan(importo_sal))), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM progress_states)
UNION ALL
SELECT 'suspensions' AS file_name, count(*) AS rows_num, 5::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM suspensions))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM suspensions))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_sospensione', count(*) FILTER (WHERE data_sospensione IS NULL)), ('data_ripresa', count(*) FILTER (WHERE data_ripresa IS NULL)), ('descrizione_motivo', count(*) FILTER (WHERE descrizione_motivo IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'variants' AS file_name, count(*) AS rows_num, 6::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM variants))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM variants))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_approvazione_variante', count(*) FILTER (WHERE data_approvazione_variante IS NULL)), ('cod_motivo_variante', count(*) FILTER (WHERE cod_motivo_variante IS NULL)), ('motivo_variante', count(*) FILTER (WHERE motivo_variante IS NULL)), ('importo_variante', count(*) FILTER (WHERE importo_variante IS NULL OR isnan(importo_variante))), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM variants)
UNION ALL
SELECT 'subcontracts' AS file_name, count(*) AS rows_num, 7::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM subcontracts))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM subcontracts))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_autorizzazione', count(*) FILTER (WHERE data_autorizzazione IS NULL)), ('cod_categoria', count(*) FILTER (WHERE cod_categoria IS NULL)), ('descrizione_categoria', count(*) FILTER (WHERE descrizione_categoria IS NULL)), ('importo_subappalto', count(*) FILTER (WHERE importo_subappalto IS NULL OR isnan(importo_subappalto))), ('cf_subappaltatore', count(*) FILTER (WHERE cf_subappaltatore IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM subcontracts)
UNION ALL
SELECT 'contract_ends' AS file_name, count(*) AS rows_num, 9::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contract_ends))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contract_ends))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cig', count(*) FILTER (WHERE cig IS NULL)), ('data_effettiva_ultimazione', count(*) FILTER (WHERE data_effettiva_ultimazione IS NULL)), ('cod_motivo_risoluzione', count(*) FILTER (WHERE cod_motivo_risoluzione IS NULL)), ('motivo_risoluzione', count(*) FILTER (WHERE motivo_risoluzione IS NULL)), ('cod_motivo_interruzione_anticipata', count(*) FILTER (WHERE cod_motivo_interruzione_anticipata IS NULL)), ('motivo_interruzione_anticipata', count(*) FILTER (WHERE motivo_interruzione_anticipata IS NULL)), ('data_cert_collaudo', count(*) FILTER (WHERE data_cert_collaudo IS NULL)), ('esito_collaudo', count(*) FILTER (WHERE esito_collaudo IS NULL)), ('data_inserimento', count(*) FILTER (WHERE data_inserimento IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM contract_ends)
UNION ALL
SELECT 'contracting_authorities' AS file_name, count(*) AS rows_num, 6::BIGINT AS cols_num, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contracting_authorities))) AS duplicated_rows, coalesce(round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT DISTINCT * FROM contracting_authorities))))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS duplicated_rows_perc, map_from_entries([('cf_amministrazione_appaltante', count(*) FILTER (WHERE cf_amministrazione_appaltante IS NULL)), ('denominazione', count(*) FILTER (WHERE denominazione IS NULL)), ('natura_giuridica_codice', count(*) FILTER (WHERE natura_giuridica_codice IS NULL)), ('natura_giuridica_descrizione', count(*) FILTER (WHERE natura_giuridica_descrizione IS NULL)), ('citta_nome', count(*) FILTER (WHERE citta_nome IS NULL)), ('sezione_regionale', count(*) FILTER (WHERE sezione_regionale IS NULL))]) AS missing FROM (SELECT DISTINCT * FROM contracting_authorities)
