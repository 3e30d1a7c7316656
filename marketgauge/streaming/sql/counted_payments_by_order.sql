SELECT *
FROM (SELECT order_id, count(*) AS payment_rows FROM raw_payments GROUP BY ALL)
NATURAL JOIN payments_by_order
