SELECT 'error_rates' AS report, count(*)::BIGINT AS row_count FROM (SELECT DISTINCT endpoint FROM request_logs)
UNION ALL SELECT 'status_codes', count(*)::BIGINT FROM (SELECT DISTINCT status_code FROM request_logs)
UNION ALL SELECT 'slow_requests', count(*)::BIGINT FROM request_logs WHERE response_time_ms > 500
