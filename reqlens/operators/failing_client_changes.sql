WITH r AS (
    SELECT client_ip, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                           THEN try_cast(rtrim("timestamp", 'Z') AS TIMESTAMP) END AS ts
    FROM request_logs WHERE status_code >= 400 AND client_ip IS NOT NULL
), f AS (
    SELECT DISTINCT date_trunc('week', ts)::DATE AS week_start, client_ip FROM r WHERE ts IS NOT NULL
), b AS (
    SELECT coalesce(n.week_start, o.week_start + 7) AS week_start, n.client_ip IS NOT NULL AS now, o.client_ip IS NOT NULL AS before
    FROM f n FULL JOIN f o ON n.client_ip = o.client_ip AND n.week_start = o.week_start + 7
)
SELECT week_start, count(*) FILTER (WHERE now)::BIGINT AS failing_clients, count(*) FILTER (WHERE now AND before)::BIGINT AS still_failing,
       count(*) FILTER (WHERE now AND NOT before)::BIGINT AS newly_failing, count(*) FILTER (WHERE before AND NOT now)::BIGINT AS recovered
FROM b GROUP BY week_start HAVING count(*) FILTER (WHERE now) > 0
