SELECT product_id, count(*) OVER rivals AS candidates,
    seller_id, overall_seller_score, seller_tier, price_index
FROM seller_product_prices
NATURAL JOIN seller_scores
WHERE seller_tier <> 'RISKY'
WINDOW rivals AS (PARTITION BY product_id)
QUALIFY row_number() OVER (rivals ORDER BY round(overall_seller_score, 9) DESC, seller_id) = 1
