WITH m AS (
    SELECT partition, "offset", value, try(decode(value)) AS txt FROM log_messages
), j AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS rec FROM m
)
SELECT partition, "offset", value FROM j WHERE rec IS NULL
