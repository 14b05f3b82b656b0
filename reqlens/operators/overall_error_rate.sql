SELECT count(*)::BIGINT AS total_requests,
       sum(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END)::BIGINT AS total_errors,
       CASE WHEN count(*) > 0 THEN sign(sum(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) * 100) * ((abs(sum(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END) * 100)::HUGEINT * 200 + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS error_rate_pct
FROM request_logs
