SELECT *,
    order_purchase_ts::DATE AS purchase_date,
    year(purchase_date) AS purchase_year,
    month(purchase_date) AS purchase_month,
    delivered_customer_ts::DATE - purchase_date AS leadtime_days,
    delivered_customer_ts::DATE - estimated_delivery_ts::DATE AS delivery_delay_days
FROM core_orders
