WITH centred AS (
    SELECT
        *,
        median(latitude) OVER county AS centre_latitude,
        median(longitude) OVER county AS centre_longitude
    FROM dim_well
    WHERE county_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW county AS (PARTITION BY county_id)
    QUALIFY count(*) OVER county >= 5
)
SELECT
    well_id, county_id, centre_latitude, centre_longitude,
    (${kilometres_from_centre}) AS distance_km
FROM centred
WHERE distance_km > 200
