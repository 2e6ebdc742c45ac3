-- Events loaded more than thirty days after their own time, per activity.
WITH ev AS (
SELECT 'TENDER_NOTICE' AS event_name, (CASE WHEN regexp_full_match(data_pubblicazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_pubblicazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_pubblicazione, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM tender_notices)
UNION ALL
SELECT 'PUBLICATIONS-EU' AS event_name, (CASE WHEN regexp_full_match(data_guce, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guce, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guce, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'PUBLICATIONS-IT' AS event_name, (CASE WHEN regexp_full_match(data_guri, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_guri, '%Y-%m-%d %H:%M:%S'), try_strptime(data_guri, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM publications)
UNION ALL
SELECT 'AWARDS' AS event_name, (CASE WHEN regexp_full_match(data_aggiudicazione_definitiva, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d %H:%M:%S'), try_strptime(data_aggiudicazione_definitiva, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM awards)
UNION ALL
SELECT 'CONTRACT_START' AS event_name, (CASE WHEN regexp_full_match(data_stipula_contratto, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_stipula_contratto, '%Y-%m-%d %H:%M:%S'), try_strptime(data_stipula_contratto, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM contract_starts)
UNION ALL
SELECT 'SUBCONTRACTS' AS event_name, (CASE WHEN regexp_full_match(data_autorizzazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_autorizzazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_autorizzazione, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM subcontracts)
UNION ALL
SELECT 'PROGRESS_STATES' AS event_name, (CASE WHEN regexp_full_match(data_emissione_sal, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_emissione_sal, '%Y-%m-%d %H:%M:%S'), try_strptime(data_emissione_sal, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM progress_states)
UNION ALL
SELECT 'SUSPENSIONS' AS event_name, (CASE WHEN regexp_full_match(data_sospensione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_sospensione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_sospensione, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'REPRISE' AS event_name, (CASE WHEN regexp_full_match(data_ripresa, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_ripresa, '%Y-%m-%d %H:%M:%S'), try_strptime(data_ripresa, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM suspensions)
UNION ALL
SELECT 'VARIANTS' AS event_name, (CASE WHEN regexp_full_match(data_approvazione_variante, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_approvazione_variante, '%Y-%m-%d %H:%M:%S'), try_strptime(data_approvazione_variante, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM variants)
UNION ALL
SELECT 'CONTRACT_END' AS event_name, (CASE WHEN regexp_full_match(data_effettiva_ultimazione, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_effettiva_ultimazione, '%Y-%m-%d %H:%M:%S'), try_strptime(data_effettiva_ultimazione, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM contract_ends)
UNION ALL
SELECT 'TESTING' AS event_name, (CASE WHEN regexp_full_match(data_cert_collaudo, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(data_cert_collaudo, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cert_collaudo, '%Y-%m-%d')) END) AS event_timestamp, data_inserimento FROM (SELECT DISTINCT * FROM contract_ends)
)
SELECT event_name, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(data_inserimento) - epoch_us(event_timestamp) > 2592000000000) AS late_events,
  max(trunc((epoch_us(data_inserimento) - epoch_us(event_timestamp)) / 86400000000.0))::BIGINT AS max_delay_days
FROM ev WHERE event_timestamp IS NOT NULL GROUP BY event_name
