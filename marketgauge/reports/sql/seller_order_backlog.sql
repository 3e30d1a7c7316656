WITH weeks AS (
    SELECT DISTINCT date_trunc('week', purchase_date)::DATE + 6 AS week_end FROM orders_enriched
), waiting AS (
    SELECT *,
        CASE
            WHEN delivered_carrier_ts::DATE <= week_end THEN 'carrier'
            WHEN order_approved_ts::DATE <= week_end THEN 'seller'
            ELSE 'approval'
        END AS place
    FROM (SELECT DISTINCT seller_id, order_id FROM core_order_items)
    JOIN orders_enriched USING (order_id)
    JOIN weeks ON purchase_date <= week_end
        AND (delivered_customer_ts::DATE <= week_end) IS NOT TRUE
    WHERE delivered_customer_ts IS NOT NULL
        OR order_status NOT IN ('delivered', 'canceled', 'unavailable')
)
SELECT seller_id, week_end,
    count(*) AS open_orders,
    count(*) FILTER (place = 'carrier') AS with_carrier,
    count(*) FILTER (place = 'seller') AS with_seller,
    count(*) FILTER (place = 'approval') AS unapproved,
    count(*) FILTER (estimated_delivery_ts::DATE <= week_end) AS overdue_orders,
    week_end - min(purchase_date) AS oldest_days
FROM waiting
GROUP BY seller_id, week_end
