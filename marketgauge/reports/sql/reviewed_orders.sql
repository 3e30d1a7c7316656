SELECT order_id, review_score, delivery_delay_days AS delay,
    round(max(distance_km), 6) AS distance, sum(freight_value) AS freight
FROM sales_with_distance
WHERE review_score IS NOT NULL
GROUP BY ALL
