SELECT order_id, customer_id, purchase_date, purchase_year, purchase_month, order_item_id,
    product_id, category_en, seller_id, price, freight_value,
    price + freight_value AS gross_item_value,
    payment_total, payment_types, max_installments, leadtime_days, delivery_delay_days, review_score
FROM core_order_items
NATURAL JOIN orders_enriched
NATURAL LEFT JOIN reviews_latest
NATURAL LEFT JOIN payments_by_order
NATURAL LEFT JOIN core_products
