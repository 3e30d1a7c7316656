SELECT product_id,
    ifnull(product_category_name_english, product_category_name) AS category_en,
    COLUMNS('_(g|cm)$')::VARCHAR::DECIMAL(28, 9)
FROM raw_products
LEFT JOIN raw_category_names USING (product_category_name)
