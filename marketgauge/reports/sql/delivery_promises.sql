SELECT seller_state, customer_state,
    count(*) AS parcels,
    mean(leadtime_days - delivery_delay_days) AS avg_promised_days,
    count(*) FILTER (delivery_delay_days <= 0) / count(*) AS on_time_share,
    list_sort(list(leadtime_days))[(count(*) * 95 + 99) // 100] AS days_to_promise
FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items)
JOIN orders_enriched USING (order_id)
LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN raw_customers USING (customer_id)
WHERE leadtime_days >= 0 AND delivery_delay_days IS NOT NULL
GROUP BY ALL
