SELECT seller_id, seller_zip_code_prefix::BIGINT AS zip_prefix, seller_city, seller_state
FROM raw_sellers
