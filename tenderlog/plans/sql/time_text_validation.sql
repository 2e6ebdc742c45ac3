-- Readable, missing and unreadable time text per event time column, over distinct rows.
SELECT 'tender_notices' AS table_name, 'data_pubblicazione' AS column_name, 'TENDER_NOTICE' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_pubblicazione IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) IS NOT NULL AND length(data_pubblicazione) > 10) AS with_time, count(*) FILTER (WHERE data_pubblicazione IS NOT NULL AND (CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM tender_notices)
UNION ALL
SELECT 'publications' AS table_name, 'data_guce' AS column_name, 'PUBLICATIONS-EU' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_guce IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END) IS NOT NULL AND length(data_guce) > 10) AS with_time, count(*) FILTER (WHERE data_guce IS NOT NULL AND (CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'publications' AS table_name, 'data_guri' AS column_name, 'PUBLICATIONS-IT' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_guri IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END) IS NOT NULL AND length(data_guri) > 10) AS with_time, count(*) FILTER (WHERE data_guri IS NOT NULL AND (CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'awards' AS table_name, 'data_aggiudicazione_definitiva' AS column_name, 'AWARDS' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_aggiudicazione_definitiva IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END) IS NOT NULL AND length(data_aggiudicazione_definitiva) > 10) AS with_time, count(*) FILTER (WHERE data_aggiudicazione_definitiva IS NOT NULL AND (CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM awards)
UNION ALL
SELECT 'contract_starts' AS table_name, 'data_stipula_contratto' AS column_name, 'CONTRACT_START' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_stipula_contratto IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END) IS NOT NULL AND length(data_stipula_contratto) > 10) AS with_time, count(*) FILTER (WHERE data_stipula_contratto IS NOT NULL AND (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM contract_starts)
UNION ALL
SELECT 'subcontracts' AS table_name, 'data_autorizzazione' AS column_name, 'SUBCONTRACTS' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_autorizzazione IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END) IS NOT NULL AND length(data_autorizzazione) > 10) AS with_time, count(*) FILTER (WHERE data_autorizzazione IS NOT NULL AND (CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM subcontracts)
UNION ALL
SELECT 'progress_states' AS table_name, 'data_emissione_sal' AS column_name, 'PROGRESS_STATES' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_emissione_sal IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END) IS NOT NULL AND length(data_emissione_sal) > 10) AS with_time, count(*) FILTER (WHERE data_emissione_sal IS NOT NULL AND (CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM progress_states)
UNION ALL
SELECT 'suspensions' AS table_name, 'data_sospensione' AS column_name, 'SUSPENSIONS' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_sospensione IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) IS NOT NULL AND length(data_sospensione) > 10) AS with_time, count(*) FILTER (WHERE data_sospensione IS NOT NULL AND (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'suspensions' AS table_name, 'data_ripresa' AS column_name, 'REPRISE' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_ripresa IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) IS NOT NULL AND length(data_ripresa) > 10) AS with_time, count(*) FILTER (WHERE data_ripresa IS NOT NULL AND (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'variants' AS table_name, 'data_approvazione_variante' AS column_name, 'VARIANTS' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_approvazione_variante IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END) IS NOT NULL AND length(data_approvazione_variante) > 10) AS with_time, count(*) FILTER (WHERE data_approvazione_variante IS NOT NULL AND (CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM variants)
UNION ALL
SELECT 'contract_ends' AS table_name, 'data_effettiva_ultimazione' AS column_name, 'CONTRACT_END' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_effettiva_ultimazione IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END) IS NOT NULL AND length(data_effettiva_ultimazione) > 10) AS with_time, count(*) FILTER (WHERE data_effettiva_ultimazione IS NOT NULL AND (CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM contract_ends)
UNION ALL
SELECT 'contract_ends' AS table_name, 'data_cert_collaudo' AS column_name, 'TESTING' AS event_name, count(*) AS rows, count(*) FILTER (WHERE data_cert_collaudo IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END) IS NOT NULL) AS readable, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END) IS NOT NULL AND length(data_cert_collaudo) > 10) AS with_time, count(*) FILTER (WHERE data_cert_collaudo IS NOT NULL AND (CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END) IS NULL) AS unreadable FROM (SELECT DISTINCT * FROM contract_ends)
