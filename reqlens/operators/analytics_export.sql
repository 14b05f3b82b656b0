WITH l AS (SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS timestamp, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs)
SELECT 'overall_error_rate' AS report, 1::BIGINT AS row_count
UNION ALL SELECT 'endpoint_error_rates', count(*)::BIGINT FROM (SELECT DISTINCT endpoint FROM l)
UNION ALL SELECT 'endpoint_latency', count(*)::BIGINT FROM (SELECT DISTINCT endpoint FROM l)
UNION ALL SELECT 'status_distribution', count(*)::BIGINT FROM (SELECT DISTINCT status_code FROM l)
UNION ALL SELECT 'traffic_by_hour', count(*)::BIGINT FROM (SELECT DISTINCT hour(timestamp) FROM l)
UNION ALL SELECT 'top_error_clients', least(10, count(*))::BIGINT FROM (SELECT client_ip FROM l GROUP BY client_ip HAVING count(*) FILTER (WHERE status_code >= 400) > 0)
