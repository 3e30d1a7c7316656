SELECT DISTINCT ON (customer_id) customer_id, recency_days, monetary, customer_value_score,
    order_id AS last_order_id,
    delivery_delay_days AS last_delay_days,
    review_score AS last_review_score,
    (delivery_delay_days > 0 OR review_score <= 2) IS TRUE AS bad_last_experience
FROM customer_scores
NATURAL JOIN orders_enriched
NATURAL LEFT JOIN reviews_latest
WHERE customer_segment = 'At Risk' AND round(monetary_score, 9) >= 80
ORDER BY order_purchase_ts DESC, order_id DESC
