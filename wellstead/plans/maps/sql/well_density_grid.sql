SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INTEGER AS lat_cell,
    floor(longitude * cells_per_degree)::INTEGER AS lon_cell,
    count(*) AS well_count,
    count(DISTINCT operator_id) AS operator_count,
    avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM dim_well)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
