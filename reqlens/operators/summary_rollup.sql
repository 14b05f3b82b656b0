WITH s AS (SELECT DISTINCT * FROM endpoint_summaries)
SELECT endpoint, count(DISTINCT batch_id)::BIGINT AS batch_count, sum(total_requests)::BIGINT AS total_requests,
       sum(error_count)::BIGINT AS error_count,
       CASE WHEN sum(total_requests) > 0 THEN sign(sum(error_count) * 100) * ((abs(sum(error_count) * 100)::HUGEINT * 200 + sum(total_requests)) // (2 * sum(total_requests)))::DOUBLE / 100 END AS error_rate_pct,
       sum(avg_response_time_ms * total_requests) FILTER (WHERE avg_response_time_ms IS NOT NULL)
         / sum(total_requests) FILTER (WHERE avg_response_time_ms IS NOT NULL) AS avg_response_time_ms
FROM s GROUP BY endpoint
