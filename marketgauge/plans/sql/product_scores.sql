SELECT kpis.* EXCLUDE (orders), round(COLUMNS('_score$')::DECIMAL(18, 9), 2)::DOUBLE, product_tier
FROM product_kpis kpis
JOIN product_scores_by_threshold USING (product_id)
WHERE min_units = 20
