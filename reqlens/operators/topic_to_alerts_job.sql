WITH m AS (
    SELECT strftime("timestamp", '%Y-%m-%d-%H-00') AS batch_id, try(decode(value)) AS txt FROM log_messages
), j AS (
    SELECT batch_id, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS rec FROM m
), r AS (
    SELECT batch_id, rec,
           CASE WHEN json_type(rec, '$.endpoint') = 'VARCHAR' THEN json_extract_string(rec, '$.endpoint') END AS endpoint,
           CASE WHEN json_type(rec, '$.status_code') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.status_code') AS BIGINT) END AS status_code,
           CASE WHEN json_type(rec, '$.response_time_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.response_time_ms') AS BIGINT) END AS ms
    FROM j
), s AS (
    SELECT batch_id, count(rec) AS records, count(*) - count(rec) AS bad,
           coalesce((printf('%.2f', count(*) FILTER (WHERE status_code >= 400)::DOUBLE / nullif(count(rec), 0) * 100)::DOUBLE > 30)::INT, 0)
           + coalesce((printf('%.2f', sum(ms)::DOUBLE / nullif(count(ms), 0))::DOUBLE > 500)::INT, 0) AS alerts
    FROM r GROUP BY batch_id, endpoint, rec IS NULL
)
SELECT batch_id, sum(records)::BIGINT AS record_count, sum(bad)::BIGINT AS undecodable_count, sum(alerts)::BIGINT AS alert_count,
       CASE WHEN sum(alerts) > 0 THEN 'alerting' ELSE 'healthy' END AS status
FROM s GROUP BY batch_id
