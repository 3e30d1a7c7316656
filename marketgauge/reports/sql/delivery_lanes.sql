SELECT seller_state, customer_state,
    count(*) AS units,
    mean(distance_km) AS avg_distance_km,
    mean(freight_value) AS avg_freight,
    mean(review_score) AS avg_review,
    quantile_disc(leadtime_days, 0.5) AS median_leadtime_days,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate
FROM sales_with_distance
NATURAL LEFT JOIN raw_sellers
NATURAL LEFT JOIN raw_customers
GROUP BY ALL
