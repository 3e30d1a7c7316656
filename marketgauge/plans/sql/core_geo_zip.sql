SELECT geolocation_zip_code_prefix::BIGINT AS zip_prefix,
    mean(geolocation_lat) AS lat, mean(geolocation_lng) AS lng
FROM raw_geolocation
GROUP BY ALL
