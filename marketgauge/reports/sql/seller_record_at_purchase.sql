-- Pairs every order with all earlier ones of its seller, which only small tables allow.
WITH sold AS (
    SELECT * FROM (SELECT DISTINCT seller_id, order_id FROM core_order_items)
    JOIN orders_enriched USING (order_id)
), earlier_orders AS (
    SELECT present.seller_id, present.order_id, present.order_purchase_ts,
        earlier.order_id AS earlier_id,
        earlier.delivered_customer_ts < present.order_purchase_ts AS delivered,
        earlier.delivery_delay_days > 0 AS late,
        max({'time': review_answered_ts, 'id': review_id, 'score': ifnull(review_score, -1)})
            AS answer
    FROM sold present
    LEFT JOIN sold earlier ON earlier.seller_id = present.seller_id
        AND earlier.order_purchase_ts < present.order_purchase_ts
    LEFT JOIN core_reviews review ON review.order_id = earlier.order_id
        AND review_answered_ts < present.order_purchase_ts
    GROUP BY ALL
)
SELECT seller_id, order_id, order_purchase_ts,
    count(earlier_id) AS prior_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (delivered AND late) AS late_orders,
    count(score) AS reviewed_orders,
    count(*) FILTER (score <= 2) AS bad_reviews,
    mean(score) AS avg_review
FROM (SELECT *, nullif(answer.score, -1) AS score FROM earlier_orders)
GROUP BY ALL
