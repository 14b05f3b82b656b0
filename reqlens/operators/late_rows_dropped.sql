WITH l AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN try_cast(rtrim(timestamp, 'Z') AS TIMESTAMP) END AS ts FROM request_logs),
b AS (SELECT batch_id, max(ts) AS batch_max FROM l GROUP BY batch_id),
w AS (SELECT batch_id, max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS wm FROM b)
SELECT l.batch_id, l.timestamp, l.endpoint, l.method, l.status_code, l.response_time_ms, l.client_ip, l.request_id
FROM l JOIN w USING (batch_id)
WHERE l.ts IS NOT NULL AND date_trunc('hour', l.ts) + INTERVAL 1 HOUR <= w.wm
