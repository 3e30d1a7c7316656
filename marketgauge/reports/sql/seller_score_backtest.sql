SELECT ifnull(earlier.seller_tier, 'UNSCORED') AS seller_tier,
    count(DISTINCT seller_id) AS sellers,
    count(*) AS later_orders,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate,
    count(*) FILTER (review_score <= 2) / count(*) AS bad_review_rate,
    mean(review_score) AS avg_review
FROM served_orders
LEFT JOIN (FROM seller_scores_by_period WHERE quarter_start IS NULL) earlier USING (seller_id)
WHERE purchase_date > (SELECT max(purchase_date) - 180 FROM orders_enriched)
GROUP BY ALL
