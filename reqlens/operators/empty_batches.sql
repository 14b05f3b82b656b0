SELECT batch_id, key, size FROM summary_listing
WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM endpoint_summaries WHERE batch_id IS NOT NULL)
