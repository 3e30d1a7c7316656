WITH ends AS (
    SELECT side, id,
        CASE
            WHEN zip_prefix IS NULL THEN 'no_zip'
            WHEN lat + lng IS NULL THEN 'no_centroid'
            ELSE 'located'
        END AS status
    FROM route_ends
)
SELECT ifnull(a.status, 'unknown') AS customer_side, ifnull(b.status, 'unknown') AS seller_side,
    count(*) AS units,
    count(DISTINCT seller_id) AS sellers,
    units / sum(units) OVER () AS share
FROM sales_mart
LEFT JOIN ends a ON a.side = 'customer' AND a.id = customer_id
LEFT JOIN ends b ON b.side = 'seller' AND b.id = seller_id
GROUP BY customer_side, seller_side
