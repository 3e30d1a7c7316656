SELECT order_id, item_total, payment_total,
    payment_total - item_total AS difference,
    CASE
        WHEN item_total IS NULL THEN 'no_items'
        WHEN payment_total IS NULL THEN 'no_payment'
        WHEN difference > 0.01 THEN 'overpaid'
        WHEN difference < -0.01 THEN 'underpaid'
    END AS finding
FROM (
    SELECT order_id, ifnull(sum(price), 0) + ifnull(sum(freight_value), 0) AS item_total
    FROM core_order_items
    GROUP BY ALL
)
NATURAL FULL JOIN (
    SELECT order_id, ifnull(payment_total, 0) AS payment_total FROM payments_by_order
)
WHERE finding IS NOT NULL
