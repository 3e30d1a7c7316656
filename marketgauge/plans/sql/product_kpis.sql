SELECT product_id, sale.category_en,
    count(*) AS units_sold,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (came_back) / count(DISTINCT customer_id) AS repeat_customer_rate,
    quantile_disc(price, 0.5) AS median_price,
    mean(price) AS avg_price,
    stddev_samp(price) AS price_volatility,
    mean(review_score) AS avg_review,
    count(*) FILTER (review_score <= 2) / count(*) AS bad_review_rate,
    mean(delivery_delay_days) AS avg_delay_days,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate,
    mean(freight_value::DOUBLE / distance_km) FILTER (distance_km > 0) AS avg_freight_per_km,
    max(product_length_cm::DOUBLE * product_width_cm * product_height_cm) AS avg_vol_cm3
FROM (
    SELECT *, min(order_id) OVER buyer <> max(order_id) OVER buyer AS came_back
    FROM sales_with_distance
    WINDOW buyer AS (PARTITION BY product_id, customer_id)
) sale
LEFT JOIN core_products USING (product_id)
GROUP BY ALL
