SELECT endpoint, count(*)::BIGINT AS total_requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       avg(response_time_ms)::DOUBLE AS avg_response_time_ms
FROM request_logs GROUP BY endpoint
