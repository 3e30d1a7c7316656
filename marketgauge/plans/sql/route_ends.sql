-- Every customer and seller with the centroid of their zip, in radians.
SELECT side, id, state, zip_prefix, radians(lat) AS lat, radians(lng) AS lng
FROM (
    SELECT 'customer' AS side, customer_id AS id, customer_state AS state, zip_prefix
    FROM core_customers
    UNION ALL
    SELECT 'seller', seller_id, seller_state, zip_prefix FROM core_sellers
)
LEFT JOIN core_geo_zip USING (zip_prefix)
