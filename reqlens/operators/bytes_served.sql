SELECT day, endpoint, total_requests, total_bytes,
       CASE WHEN of_day > 0 THEN ((total_bytes * 20000 + of_day) // (2 * of_day))::DOUBLE / 100 END AS percentage
FROM (
  SELECT *, (sum(total_bytes) OVER (PARTITION BY day))::HUGEINT AS of_day
  FROM (
    SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, endpoint, count(*) AS total_requests,
           coalesce(sum(response_bytes), 0)::BIGINT AS total_bytes
    FROM gateway_requests GROUP BY ALL
  )
)
