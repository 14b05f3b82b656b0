WITH s AS (WITH r AS (WITH f AS (
    SELECT *, regexp_extract(path, '/raw/logs_([^/]+)\.json$', 1) AS batch_id FROM raw_log_files
    WHERE regexp_matches(path, '/raw/logs_([^/]+)\.json$')
), cur AS (
    SELECT * FROM f
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY last_modified DESC, version_id DESC) = 1
), parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' END, false) AS is_array,
           list_filter(string_split_regex(content, '\r?\n'), lambda l: trim(l) <> '') AS lines
    FROM cur
), checked AS (
    SELECT *,
           CASE WHEN is_array THEN coalesce(list_bool_and(list_transform(json_extract(content, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
                ELSE coalesce(list_bool_and(list_transform(lines, lambda l: CASE WHEN json_valid(l) THEN json_type(l) = 'OBJECT' ELSE false END)), true) END AS readable,
           CASE WHEN is_array THEN list_transform(json_extract(content, '$[*]'), lambda e: e::VARCHAR) ELSE lines END AS recs
    FROM parsed
), recs AS (
    SELECT path, version_id, batch_id, unnest(recs)::JSON AS rec FROM checked WHERE readable
)
SELECT batch_id,
       CASE WHEN json_type(rec, '$.timestamp') = 'VARCHAR' THEN json_extract_string(rec, '$.timestamp') END AS timestamp,
       CASE WHEN json_type(rec, '$.endpoint') = 'VARCHAR' THEN json_extract_string(rec, '$.endpoint') END AS endpoint,
       CASE WHEN json_type(rec, '$.method') = 'VARCHAR' THEN json_extract_string(rec, '$.method') END AS method,
       CASE WHEN json_type(rec, '$.status_code') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.status_code') AS BIGINT) END AS status_code,
       CASE WHEN json_type(rec, '$.response_time_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.response_time_ms') AS BIGINT) END AS response_time_ms,
       CASE WHEN json_type(rec, '$.client_ip') = 'VARCHAR' THEN json_extract_string(rec, '$.client_ip') END AS client_ip,
       CASE WHEN json_type(rec, '$.request_id') = 'VARCHAR' THEN json_extract_string(rec, '$.request_id') END AS request_id
FROM recs)
SELECT batch_id, endpoint,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100 IS NOT NULL THEN printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE END AS error_rate,
       CASE WHEN sum(response_time_ms)::DOUBLE / count(response_time_ms) IS NOT NULL THEN printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE END AS avg_response_time_ms
FROM r GROUP BY batch_id, endpoint)
SELECT batch_id, endpoint, 'high_error_rate' AS rule, error_rate AS value, 30.0::DOUBLE AS threshold,
       'HIGH ERROR RATE: ' || coalesce(endpoint, 'null') || ' has ' || error_rate::VARCHAR || '% error rate' AS message
FROM s WHERE error_rate > 30
UNION ALL
SELECT batch_id, endpoint, 'slow_endpoint' AS rule, avg_response_time_ms AS value, 500.0::DOUBLE AS threshold,
       'SLOW ENDPOINT: ' || coalesce(endpoint, 'null') || ' avg response ' || avg_response_time_ms::VARCHAR || 'ms' AS message
FROM s WHERE avg_response_time_ms > 500
