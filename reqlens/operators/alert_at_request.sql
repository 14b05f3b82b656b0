WITH s AS (
    SELECT batch_id, endpoint,
           printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE > 30 AS high,
           coalesce(printf('%.2f', sum(response_time_ms)::DOUBLE / nullif(count(response_time_ms), 0))::DOUBLE > 500, false) AS slow
    FROM request_logs GROUP BY batch_id, endpoint
), known AS (
    SELECT *, coalesce(endpoint, chr(0)) AS e,
           try_strptime(batch_id, '%Y-%m-%d-%H-%M') + INTERVAL 1 MINUTE AS known_at
    FROM s WHERE try_strptime(batch_id, '%Y-%m-%d-%H-%M') IS NOT NULL
), r AS (
    SELECT *, coalesce(endpoint, chr(0)) AS e,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                THEN try_cast(rtrim("timestamp", 'Z') AS TIMESTAMP) END AS ts
    FROM request_logs
)
SELECT r.ts AS "timestamp", r.endpoint, r.status_code, r.client_ip, r.request_id, known.batch_id AS known_batch_id,
       coalesce(known.high, false) AS high_error_rate, coalesce(known.slow, false) AS slow_endpoint
FROM (SELECT * FROM r WHERE ts IS NOT NULL) r ASOF LEFT JOIN known ON r.e = known.e AND r.ts >= known.known_at
