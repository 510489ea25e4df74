WITH records AS (${cleaned_records})
SELECT record_id, 'ck_lat' AS constraint_name, source_well_id, latitude AS bad_value
FROM records WHERE abs(latitude) > 90
UNION ALL
SELECT record_id, 'ck_lon', source_well_id, longitude FROM records WHERE abs(longitude) > 180
