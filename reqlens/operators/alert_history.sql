SELECT batch_id, endpoint, 'high_error_rate' AS rule, error_rate AS value, 30.0::DOUBLE AS threshold,
       'HIGH ERROR RATE: ' || coalesce(endpoint, 'null') || ' has ' || error_rate::VARCHAR || '% error rate' AS message
FROM (SELECT DISTINCT * FROM endpoint_summaries) AS s WHERE error_rate > 30
UNION ALL
SELECT batch_id, endpoint, 'slow_endpoint' AS rule, avg_response_time_ms AS value, 500.0::DOUBLE AS threshold,
       'SLOW ENDPOINT: ' || coalesce(endpoint, 'null') || ' avg response ' || avg_response_time_ms::VARCHAR || 'ms' AS message
FROM (SELECT DISTINCT * FROM endpoint_summaries) AS s WHERE avg_response_time_ms > 500
