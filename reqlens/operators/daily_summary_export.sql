WITH l AS (SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS timestamp, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs)
SELECT timestamp::DATE AS day, endpoint,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100 IS NOT NULL THEN printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE END AS error_rate,
       CASE WHEN sum(response_time_ms)::DOUBLE / count(response_time_ms) IS NOT NULL THEN printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE END AS avg_response_time_ms
FROM l WHERE timestamp IS NOT NULL GROUP BY timestamp::DATE, endpoint
