WITH keys (table_name, key, is_incomplete) AS (
    SELECT 'raw_orders', order_id,
        order_id || customer_id || order_status || order_purchase_timestamp IS NULL
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', NULL, order_id || order_item_id || product_id || seller_id IS NULL
    FROM raw_order_items
    UNION ALL SELECT 'raw_payments', NULL, order_id || payment_sequential IS NULL FROM raw_payments
    UNION ALL SELECT 'raw_reviews', NULL, order_id || review_id IS NULL FROM raw_reviews
    UNION ALL SELECT 'raw_products', product_id, product_id IS NULL FROM raw_products
    UNION ALL
    SELECT 'raw_category_names', product_category_name, product_category_name IS NULL
    FROM raw_category_names
    UNION ALL
    SELECT 'raw_customers', customer_id, customer_id || customer_unique_id IS NULL
    FROM raw_customers
    UNION ALL SELECT 'raw_sellers', seller_id, seller_id IS NULL FROM raw_sellers
)
SELECT table_name,
    count(is_incomplete) AS checked_rows,
    count(*) FILTER (is_incomplete) AS incomplete_rows,
    count(key) - count(DISTINCT key) AS duplicate_keys
FROM unnest([
    'raw_orders', 'raw_order_items', 'raw_payments', 'raw_reviews', 'raw_products',
    'raw_category_names', 'raw_customers', 'raw_sellers'
]) names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
