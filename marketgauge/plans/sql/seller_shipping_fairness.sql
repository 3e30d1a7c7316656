SELECT seller_id,
    count(*) AS shipments,
    mean(freight_value::DOUBLE / distance_km) FILTER (distance_km > 0) AS avg_freight_per_km,
    mean(review_score) AS ship_avg_review
FROM sales_with_distance
WHERE distance_km >= 0
GROUP BY ALL
