SELECT client_ip, count(*)::BIGINT AS total_requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count
FROM request_logs GROUP BY client_ip HAVING count(*) FILTER (WHERE status_code >= 400) > 0
