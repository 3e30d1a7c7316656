SELECT * RENAME (
    order_purchase_timestamp AS order_purchase_ts,
    order_approved_at AS order_approved_ts,
    order_delivered_carrier_date AS delivered_carrier_ts,
    order_delivered_customer_date AS delivered_customer_ts,
    order_estimated_delivery_date AS estimated_delivery_ts
)
FROM raw_orders
