WITH l AS (SELECT batch_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS ts FROM request_logs)
SELECT batch_id, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS invalid_timestamp_count,
       min(ts) AS min_timestamp, max(ts) AS max_timestamp
FROM l GROUP BY batch_id
