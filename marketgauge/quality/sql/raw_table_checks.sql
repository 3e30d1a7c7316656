WITH tables (checked_rows, failures) AS (
    SELECT count(*), MAP {
        'item_repeated': count(*) - count(DISTINCT (order_id, order_item_id)),
        'item_no_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)),
        'item_no_product':
            count(*) FILTER (product_id NOT IN (SELECT product_id FROM raw_products)),
        'item_no_seller': count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM raw_sellers)),
        'item_bad_time':
            count(shipping_limit_date) - (SELECT count(shipping_limit_ts) FROM core_order_items)
    }
    FROM raw_order_items
    UNION ALL
    SELECT count(*), MAP {
        'order_no_customer':
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customers)),
        'order_no_items': count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_order_items)),
        'order_time_reversed':
            count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
    }
    FROM raw_orders
    UNION ALL
    SELECT count(*), MAP {
        'payment_repeated': count(*) - count(DISTINCT (order_id, payment_sequential)),
        'payment_no_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders))
    }
    FROM raw_payments
    UNION ALL
    SELECT count(*), MAP {
        'review_no_order': count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)),
        'review_bad_score': count(*) - count(*) FILTER (review_score BETWEEN 1 AND 5),
        'review_bad_time':
            count(review_answer_timestamp) - (SELECT count(review_answered_ts) FROM core_reviews)
    }
    FROM raw_reviews
    UNION ALL
    SELECT count(*), MAP {
        'product_untranslated': count(product_category_name) - count(product_category_name_english)
    }
    FROM raw_products NATURAL LEFT JOIN raw_category_names
    UNION ALL
    SELECT count(*), MAP {
        'customer_bad_zip': count(*) - count(*) FILTER (customer_zip_code_prefix ~ '\s*[-+]?\d+\s*')
    }
    FROM raw_customers
    UNION ALL
    SELECT count(*), MAP {
        'seller_bad_zip': count(*) - count(*) FILTER (seller_zip_code_prefix ~ '\s*[-+]?\d+\s*')
    }
    FROM raw_sellers
    UNION ALL
    SELECT count(*), MAP {
        'geo_bad_zip': count(*) - count(*) FILTER (geolocation_zip_code_prefix ~ '\s*[-+]?\d+\s*')
    }
    FROM raw_geolocation
)
SELECT unnest(map_keys(failures)) AS check_name, checked_rows,
    unnest(map_values(failures)) AS failed_rows
FROM tables
