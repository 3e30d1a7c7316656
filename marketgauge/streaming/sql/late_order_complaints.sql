SELECT DISTINCT order_id, review_id, review_answered_ts, review_score, customer_id,
    delivery_delay_days
FROM core_reviews
NATURAL JOIN orders_enriched
WHERE delivery_delay_days > 0
    AND review_score <= 2
    AND review_answered_ts BETWEEN order_purchase_ts AND order_purchase_ts + INTERVAL 60 DAY
