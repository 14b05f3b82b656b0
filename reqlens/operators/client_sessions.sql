WITH gaps AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY client_ip ORDER BY "timestamp") > INTERVAL 30 MINUTE, true) AS begins
    FROM gateway_requests WHERE client_ip IS NOT NULL
), visits AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY client_ip ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT client_ip, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*)::BIGINT AS request_count,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count
FROM visits GROUP BY client_ip, visit
