SELECT purchase_date,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(delivered_customer_ts) AS delivered_orders,
    count(*) FILTER (delivery_delay_days > 0) / count(*) AS late_rate,
    mean(leadtime_days) AS avg_leadtime_days
FROM orders_enriched
GROUP BY ALL
