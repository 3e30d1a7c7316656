SELECT ifnull(s.seller_tier, 'UNSCORED') AS seller_tier,
    ifnull(p.product_tier, 'UNSCORED') AS product_tier,
    count(*) AS units, count(DISTINCT order_id) AS orders,
    sum(price) AS revenue, mean(review_score) AS avg_review
FROM sales_mart
LEFT JOIN seller_scores s USING (seller_id)
LEFT JOIN product_scores p USING (product_id)
GROUP BY ALL
