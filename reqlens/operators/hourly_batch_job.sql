WITH s AS (SELECT batch_id, endpoint,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100 IS NOT NULL THEN printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE END AS error_rate,
       CASE WHEN sum(response_time_ms)::DOUBLE / count(response_time_ms) IS NOT NULL THEN printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE END AS avg_response_time_ms
FROM request_logs GROUP BY batch_id, endpoint),
latest AS (SELECT * FROM s WHERE batch_id = (SELECT max(batch_id) FROM request_logs))
SELECT batch_id, endpoint, 'high_error_rate' AS rule, error_rate AS value, 30.0::DOUBLE AS threshold,
       'HIGH ERROR RATE: ' || coalesce(endpoint, 'null') || ' has ' || error_rate::VARCHAR || '% error rate' AS message
FROM latest WHERE error_rate > 30
UNION ALL
SELECT batch_id, endpoint, 'slow_endpoint' AS rule, avg_response_time_ms AS value, 500.0::DOUBLE AS threshold,
       'SLOW ENDPOINT: ' || coalesce(endpoint, 'null') || ' avg response ' || avg_response_time_ms::VARCHAR || 'ms' AS message
FROM latest WHERE avg_response_time_ms > 500
