WITH pairs AS (
    SELECT f.access_id, f."timestamp", f.client_ip, f.endpoint, f.method, f.status_code,
           s.access_id AS repaired_by, floor(date_diff('microsecond', f."timestamp", s."timestamp") / 1000)::BIGINT AS wait_ms,
           row_number() OVER (PARTITION BY f.access_id ORDER BY s."timestamp", s.access_id) AS place
    FROM gateway_requests f
    JOIN gateway_requests s ON s.client_ip = f.client_ip AND s.endpoint = f.endpoint AND s.method = f.method
     AND s."timestamp" > f."timestamp" AND s."timestamp" <= f."timestamp" + INTERVAL 5 MINUTE
    WHERE f.status_code >= 400 AND s.status_code BETWEEN 200 AND 399
)
SELECT * EXCLUDE (place) FROM pairs WHERE place = 1
