WITH m AS (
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
FROM j WHERE rec IS NOT NULL
