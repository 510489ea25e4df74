-- The haversine distance between a row's position and its centre.
2 * 6371 * asin(least(1, sqrt(
    sin(radians(latitude - centre_latitude) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(centre_latitude))
    * sin(radians(longitude - centre_longitude) / 2) ** 2
)))
