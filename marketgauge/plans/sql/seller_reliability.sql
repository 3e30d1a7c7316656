SELECT seller_id,
    count(*) AS orders_served,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate,
    mean(delivery_delay_days) AS avg_delay_days,
    mean(review_score) AS seller_overall_review
FROM served_orders
GROUP BY ALL
