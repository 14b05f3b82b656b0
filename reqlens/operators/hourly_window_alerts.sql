WITH h AS (WITH d AS (WITH m AS (
    SELECT partition, "offset", value, try(decode(value)) AS txt FROM log_messages
), j AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS rec FROM m
)
SELECT partition, "offset",
       CASE WHEN json_type(rec, '$.timestamp') = 'VARCHAR' THEN json_extract_string(rec, '$.timestamp') END AS timestamp,
       CASE WHEN json_type(rec, '$.endpoint') = 'VARCHAR' THEN json_extract_string(rec, '$.endpoint') END AS endpoint,
       CASE WHEN json_type(rec, '$.method') = 'VARCHAR' THEN json_extract_string(rec, '$.method') END AS method,
       CASE WHEN json_type(rec, '$.status_code') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.status_code') AS BIGINT) END AS status_code,
       CASE WHEN json_type(rec, '$.response_time_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.response_time_ms') AS BIGINT) END AS response_time_ms,
       CASE WHEN json_type(rec, '$.client_ip') = 'VARCHAR' THEN json_extract_string(rec, '$.client_ip') END AS client_ip,
       CASE WHEN json_type(rec, '$.request_id') = 'VARCHAR' THEN json_extract_string(rec, '$.request_id') END AS request_id
FROM j WHERE rec IS NOT NULL),
t AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS ts FROM d),
w AS (SELECT date_trunc('hour', ts) AS window_start, endpoint,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100 IS NOT NULL THEN printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE END AS error_rate,
       CASE WHEN sum(response_time_ms)::DOUBLE / count(response_time_ms) IS NOT NULL THEN printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE END AS avg_response_time_ms
      FROM t WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts), endpoint)
SELECT * FROM w
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM t) - INTERVAL 10 MINUTE)
SELECT window_start, endpoint, 'high_error_rate' AS rule, error_rate AS value, 30.0::DOUBLE AS threshold,
       'HIGH ERROR RATE: ' || coalesce(endpoint, 'null') || ' has ' || error_rate::VARCHAR || '% error rate' AS message
FROM h WHERE error_rate > 30
UNION ALL
SELECT window_start, endpoint, 'slow_endpoint' AS rule, avg_response_time_ms AS value, 500.0::DOUBLE AS threshold,
       'SLOW ENDPOINT: ' || coalesce(endpoint, 'null') || ' avg response ' || avg_response_time_ms::VARCHAR || 'ms' AS message
FROM h WHERE avg_response_time_ms > 500
