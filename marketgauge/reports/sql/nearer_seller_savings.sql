WITH shipped AS (
    SELECT product_id, customer_id, seller_id, distance_km
    FROM sales_with_distance
    WHERE distance_km >= 0
), nearest AS (
    SELECT product_id, customer_id,
        min(2 * 6371.01 * asin(sqrt(
            sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
        ))) AS nearest_km
    FROM (SELECT DISTINCT product_id, customer_id FROM shipped)
    NATURAL JOIN (SELECT DISTINCT product_id, seller_id FROM shipped)
    JOIN route_ends a ON a.side = 'customer' AND a.id = customer_id
    JOIN route_ends b ON b.side = 'seller' AND b.id = seller_id
    GROUP BY ALL
)
SELECT product_id,
    count(*) AS units,
    count(DISTINCT seller_id) AS sellers,
    mean(distance_km) AS avg_distance_km,
    mean(nearest_km) AS avg_nearest_km,
    count(*) FILTER (distance_km - nearest_km > 100) AS units_with_nearer
FROM shipped
NATURAL JOIN nearest
GROUP BY ALL
