SELECT endpoint, CASE WHEN count(response_time_ms) > 0 THEN sign(sum(response_time_ms)) * ((abs(sum(response_time_ms))::HUGEINT * 200 + count(response_time_ms)) // (2 * count(response_time_ms)))::DOUBLE / 100 END AS avg_response_time_ms,
       max(response_time_ms) AS max_response_time_ms, min(response_time_ms) AS min_response_time_ms
FROM request_logs GROUP BY endpoint
ORDER BY avg_response_time_ms DESC NULLS LAST, endpoint ASC NULLS FIRST
