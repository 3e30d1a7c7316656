SELECT customer_id,
    max(purchase_date) AS last_purchase,
    max(last_purchase) OVER () AS max_date,
    max_date - last_purchase AS recency_days,
    count(*) AS freq_orders,
    sum(revenue) AS monetary
FROM valued_orders
GROUP BY customer_id
