SELECT category_en,
    row_number() OVER (
        PARTITION BY category_en ORDER BY overall_product_score DESC, units_sold DESC, product_id
    ) AS place,
    product_id, units_sold, overall_product_score, product_tier
FROM product_scores
QUALIFY place <= 5
