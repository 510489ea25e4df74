SELECT * EXCLUDE (received_at) FROM (${accepted_volumes})
