SELECT DISTINCT seller_id, purchase_date,
    count(*) OVER (PARTITION BY seller_id, purchase_date) AS orders_day,
    count(*) OVER recent AS orders_30d,
    count(*) FILTER (delivery_delay_days > 0) OVER recent / orders_30d AS late_rate_30d,
    count(*) FILTER (review_score <= 2) OVER recent / orders_30d AS bad_review_rate_30d
FROM served_orders
WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 29 DAY PRECEDING)
