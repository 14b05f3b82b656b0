WITH l AS (SELECT DISTINCT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS time, timestamp AS stored, batch_id, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs)
SELECT time::DATE AS day, batch_id, time AS timestamp, trim(split_part(endpoint, '?', 1), ' ') AS endpoint,
       translate(trim(method, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS method,
       status_code, response_time_ms, trim(client_ip, ' ') AS client_ip, request_id
FROM l WHERE time IS NOT NULL
