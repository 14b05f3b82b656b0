SELECT timestamp, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs
