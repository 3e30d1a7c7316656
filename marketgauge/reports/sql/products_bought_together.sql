WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS orders_both, a.baskets AS orders_a, b.baskets AS orders_b,
    orders_both / orders_a AS confidence_a_to_b,
    orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING orders_both >= 3
