SELECT endpoint, count(*)::BIGINT AS total_requests, count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) > 0 THEN sign(count(*) FILTER (WHERE status_code >= 400) * 100) * ((abs(count(*) FILTER (WHERE status_code >= 400) * 100)::HUGEINT * 200 + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS error_rate_pct,
       CASE WHEN count(response_time_ms) > 0 THEN sign(sum(response_time_ms)) * ((abs(sum(response_time_ms))::HUGEINT * 200 + count(response_time_ms)) // (2 * count(response_time_ms)))::DOUBLE / 100 END AS avg_response_time_ms
FROM request_logs GROUP BY endpoint
ORDER BY error_rate_pct DESC NULLS LAST, endpoint ASC NULLS FIRST
