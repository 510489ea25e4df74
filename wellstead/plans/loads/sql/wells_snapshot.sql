SELECT * EXCLUDE (record_id, sent_at, in_range) FROM (${resolved_records})
