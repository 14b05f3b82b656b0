SELECT batch_id, endpoint,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100 IS NOT NULL THEN printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE END AS error_rate,
       CASE WHEN sum(response_time_ms)::DOUBLE / count(response_time_ms) IS NOT NULL THEN printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE END AS avg_response_time_ms
FROM request_logs GROUP BY batch_id, endpoint
