SELECT 'Point' AS geometry_type, longitude AS x, latitude AS y, *
FROM (${wells_snapshot})
WHERE coord_valid
