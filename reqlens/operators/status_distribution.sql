WITH c AS (SELECT status_code, count(*)::BIGINT AS count FROM request_logs GROUP BY status_code)
SELECT status_code, count, CASE WHEN (SELECT sum(count) FROM c) > 0 THEN sign(count * 100) * ((abs(count * 100)::HUGEINT * 200 + (SELECT sum(count) FROM c)) // (2 * (SELECT sum(count) FROM c)))::DOUBLE / 100 END AS percentage
FROM c ORDER BY status_code ASC NULLS FIRST
