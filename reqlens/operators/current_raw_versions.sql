SELECT path, regexp_extract(path, '/raw/logs_([^/]+)\.json$', 1) AS batch_id,
       arg_max(version_id, (last_modified, version_id)) AS version_id,
       max(last_modified) AS last_modified,
       arg_max(length, (last_modified, version_id)) AS length,
       count(*)::BIGINT AS version_count
FROM raw_log_files WHERE regexp_matches(path, '/raw/logs_([^/]+)\.json$') GROUP BY path
