WITH kept AS (
    FROM (${rate_readings})
    WHERE NOT is_aggregate
        AND area IN (SELECT state_name FROM dim_state WHERE state_code IN ('NY', 'WV'))
)
SELECT * EXCLUDE (received_at) FROM (${paired_readings})
