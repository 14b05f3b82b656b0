WITH latest AS (SELECT max(batch_id) AS batch_id FROM summary_listing),
a AS (SELECT batch_id, endpoint, 'high_error_rate' AS rule, error_rate AS value, 30.0::DOUBLE AS threshold,
       'HIGH ERROR RATE: ' || coalesce(endpoint, 'null') || ' has ' || error_rate::VARCHAR || '% error rate' AS message
FROM (SELECT DISTINCT * FROM endpoint_summaries WHERE batch_id = (SELECT max(batch_id) FROM summary_listing)) AS s WHERE error_rate > 30
UNION ALL
SELECT batch_id, endpoint, 'slow_endpoint' AS rule, avg_response_time_ms AS value, 500.0::DOUBLE AS threshold,
       'SLOW ENDPOINT: ' || coalesce(endpoint, 'null') || ' avg response ' || avg_response_time_ms::VARCHAR || 'ms' AS message
FROM (SELECT DISTINCT * FROM endpoint_summaries WHERE batch_id = (SELECT max(batch_id) FROM summary_listing)) AS s WHERE avg_response_time_ms > 500)
SELECT batch_id,
       CASE WHEN batch_id IS NULL THEN 'no_data' WHEN (SELECT count(*) FROM a) > 0 THEN 'alerting' ELSE 'healthy' END AS status,
       CASE WHEN batch_id IS NULL THEN 0 ELSE (SELECT count(*) FROM a) END::BIGINT AS alert_count
FROM latest
