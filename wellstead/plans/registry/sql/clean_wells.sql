SELECT * EXCLUDE (sent_at, in_range) FROM (${cleaned_records})
