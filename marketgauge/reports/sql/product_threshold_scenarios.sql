SELECT min_units, product_id, units_sold,
    round(overall_product_score::DECIMAL(18, 9), 2)::DOUBLE AS overall_product_score, product_tier
FROM product_scores_by_threshold
