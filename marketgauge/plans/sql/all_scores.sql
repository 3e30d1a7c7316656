-- The three score tables in the form that they share. In a CSV export, empty text is null.
SELECT 'seller_scores' AS score_table, seller_id AS entity_id, overall_seller_score AS score,
    seller_tier AS tier, NULL::VARCHAR AS category_en
FROM seller_scores
UNION ALL
SELECT 'product_scores', product_id, overall_product_score, product_tier, nullif(category_en, '')
FROM product_scores
UNION ALL
SELECT 'customer_scores', customer_id, customer_value_score, customer_segment, NULL
FROM customer_scores
