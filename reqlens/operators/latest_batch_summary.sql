SELECT * FROM (SELECT DISTINCT * FROM endpoint_summaries WHERE batch_id = (SELECT max(batch_id) FROM summary_listing))
