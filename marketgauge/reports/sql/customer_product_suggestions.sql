WITH favourites AS (
    SELECT customer_id, category_en
    FROM sales_mart
    WHERE category_en IS NOT NULL
    GROUP BY customer_id, category_en
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_en) = 1
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY overall_product_score DESC, product_id)
        AS place,
    category_en, product_id, overall_product_score
FROM favourites
JOIN product_scores USING (category_en)
ANTI JOIN sales_mart USING (customer_id, product_id)
WHERE product_tier IN ('HERO', 'STRONG')
QUALIFY place <= 3
