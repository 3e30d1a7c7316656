WITH histories AS (
    SELECT product_id, list(purchase_date ORDER BY purchase_date) AS dates
    FROM (
        SELECT DISTINCT product_id, customer_unique_id, order_id, purchase_date
        FROM sales_mart
        NATURAL JOIN raw_customers
    )
    GROUP BY product_id, customer_unique_id
)
SELECT product_id,
    count(*) AS buyers,
    count(dates[2]) AS repeat_buyers,
    repeat_buyers / buyers AS repeat_share,
    mean(dates[2] - dates[1]) AS avg_days_to_repeat
FROM histories
GROUP BY product_id
