WITH filled AS (
    SELECT 'core_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_orders
    UNION ALL BY NAME
    SELECT 'core_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_order_items
    UNION ALL BY NAME
    SELECT 'core_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_payments
    UNION ALL BY NAME
    SELECT 'core_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_reviews
    UNION ALL BY NAME
    SELECT 'core_products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_products
    UNION ALL BY NAME
    SELECT 'core_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_customers
    UNION ALL BY NAME
    SELECT 'core_sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_sellers
    UNION ALL BY NAME
    SELECT 'core_geo_zip' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM core_geo_zip
)
SELECT table_name, column_name, row_count, row_count - known AS null_count
FROM (UNPIVOT filled ON * EXCLUDE (table_name, row_count) INTO NAME column_name VALUE known)
