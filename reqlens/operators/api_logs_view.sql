SELECT CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS timestamp, endpoint, method, status_code, response_time_ms, client_ip, request_id FROM request_logs
