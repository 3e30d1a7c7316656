SELECT 'core_orders' AS dataset_name, count(*) AS row_count, NULL::DOUBLE AS score_sum
FROM core_orders
UNION ALL SELECT 'core_order_items', count(*), NULL FROM core_order_items
UNION ALL SELECT 'core_payments', count(*), NULL FROM core_payments
UNION ALL SELECT 'core_reviews', count(*), NULL FROM core_reviews
UNION ALL SELECT 'core_products', count(*), NULL FROM core_products
UNION ALL SELECT 'core_customers', count(*), NULL FROM core_customers
UNION ALL SELECT 'core_sellers', count(*), NULL FROM core_sellers
UNION ALL SELECT 'core_geo_zip', count(*), NULL FROM core_geo_zip
UNION ALL SELECT 'reviews_latest', count(*), NULL FROM reviews_latest
UNION ALL SELECT 'orders_enriched', count(*), NULL FROM orders_enriched
UNION ALL SELECT 'payments_by_order', count(*), NULL FROM payments_by_order
UNION ALL SELECT 'sales_mart', count(*), NULL FROM sales_mart
UNION ALL SELECT 'sales_with_distance', count(*), NULL FROM sales_with_distance
UNION ALL SELECT 'seller_scores', count(*), sum(overall_seller_score) FROM seller_scores
UNION ALL SELECT 'product_scores', count(*), sum(overall_product_score) FROM product_scores
UNION ALL SELECT 'customer_scores', count(*), sum(customer_value_score) FROM customer_scores
