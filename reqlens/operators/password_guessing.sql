WITH sign_ins AS (
  SELECT client_ip, timestamp AS moment, status_code FROM gateway_requests
  WHERE endpoint = '/api/v1/auth/login' AND client_ip IS NOT NULL
), gaps AS (
  SELECT client_ip, moment, coalesce(moment > (lag(moment) OVER w) + INTERVAL 60 SECONDS, true)::INT AS begins
  FROM sign_ins WHERE status_code IN (401, 403) WINDOW w AS (PARTITION BY client_ip ORDER BY moment)
), runs AS (
  SELECT client_ip, moment, sum(begins) OVER (PARTITION BY client_ip ORDER BY moment ROWS UNBOUNDED PRECEDING) AS run FROM gaps
), attacks AS (
  SELECT client_ip, min(moment) AS first_failure, max(moment) AS last_failure, count(*) AS failure_count
  FROM runs GROUP BY client_ip, run HAVING count(*) >= 20
)
SELECT *, EXISTS (
  SELECT 1 FROM sign_ins s WHERE s.client_ip = a.client_ip AND s.status_code BETWEEN 200 AND 299
  AND s.moment BETWEEN a.first_failure AND a.last_failure + INTERVAL 60 SECONDS
) AS got_in FROM attacks a
