SELECT purchase_year, purchase_month, grouping(category_en) = 1 AS is_total, category_en,
    count(*) AS units,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT seller_id) AS sellers,
    sum(price) AS revenue,
    sum(freight_value) AS freight,
    mean(review_score) AS avg_review,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate
FROM sales_mart
GROUP BY purchase_year, purchase_month, ROLLUP (category_en)
