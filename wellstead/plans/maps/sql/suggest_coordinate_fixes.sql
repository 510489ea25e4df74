WITH undone AS (
    SELECT
        well_id,
        centre_latitude,
        centre_longitude,
        unnest(['latitude_sign', 'longitude_sign', 'two_signs', 'swapped']) AS slip,
        unnest([-w.latitude, w.latitude, -w.latitude, w.longitude]) AS latitude,
        unnest([w.longitude, -w.longitude, -w.longitude, w.latitude]) AS longitude
    FROM (${misplaced_wells}) JOIN dim_well AS w USING (well_id)
)
SELECT well_id, slip, latitude, longitude, (${kilometres_from_centre}) AS distance_km
FROM undone
WHERE abs(latitude) <= 90 AND distance_km <= 200
QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY distance_km, slip) = 1
