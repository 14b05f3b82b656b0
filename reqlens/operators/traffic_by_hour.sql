WITH l AS (SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS timestamp, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs)
SELECT hour(timestamp)::INTEGER AS hour, count(*)::BIGINT AS request_count,
       CASE WHEN count(response_time_ms) > 0 THEN sign(sum(response_time_ms)) * ((abs(sum(response_time_ms))::HUGEINT * 200 + count(response_time_ms)) // (2 * count(response_time_ms)))::DOUBLE / 100 END AS avg_response_time_ms
FROM l GROUP BY hour(timestamp) ORDER BY hour ASC NULLS FIRST
