-- Every order with the sum of its items' prices.
SELECT *,
    (SELECT sum(price) FROM core_order_items item WHERE item.order_id = placed.order_id) AS revenue
FROM orders_enriched placed
