WITH f AS (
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
SELECT path, batch_id, version_id, length FROM checked WHERE NOT readable
