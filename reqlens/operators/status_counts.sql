SELECT status_code, count(*)::BIGINT AS count FROM request_logs GROUP BY status_code ORDER BY status_code ASC NULLS FIRST
