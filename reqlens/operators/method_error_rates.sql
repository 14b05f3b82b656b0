SELECT method, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       floor((count(*) FILTER (status_code >= 400) * 20000 + count(*)) / (2 * count(*))::DOUBLE) / 100 AS error_rate_pct
FROM request_logs GROUP BY method
