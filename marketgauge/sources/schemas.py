"""Explicit schemas and constraints for the nine raw tables. Readers never infer a schema."""

RAW_SCHEMAS = {
    "raw_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "raw_order_items": """
        order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date string, price double, freight_value double""",
    "raw_payments": """
        order_id string, payment_sequential bigint, payment_type string,
        payment_installments bigint, payment_value double""",
    "raw_reviews": """
        review_id string, order_id string, review_score bigint,
        review_comment_title string, review_comment_message string,
        review_creation_date string, review_answer_timestamp string""",
    "raw_products": """
        product_id string, product_category_name string, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double""",
    "raw_category_names": """
        product_category_name string, product_category_name_english string""",
    "raw_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string""",
    "raw_sellers": """
        seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string""",
    "raw_geolocation": """
        geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
}

# Columns that must not be null.
REQUIRED_COLUMNS = {
    "raw_orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    ],
    "raw_order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_reviews": ["review_id", "order_id"],
    "raw_products": ["product_id"],
    "raw_category_names": ["product_category_name"],
    "raw_customers": ["customer_id", "customer_unique_id"],
    "raw_sellers": ["seller_id"],
}

# Columns that must be unique.
UNIQUE_KEYS = {
    "raw_orders": "order_id",
    "raw_products": "product_id",
    "raw_category_names": "product_category_name",
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
}
