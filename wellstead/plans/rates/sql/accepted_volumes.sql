WITH kept AS (FROM (${rate_readings}) WHERE NOT is_aggregate)
SELECT * FROM (${paired_readings})
