SELECT kpis.category_en,
    count(*) AS products,
    sum(kpis.units_sold)::BIGINT AS units_sold,
    count(product_tier) AS scored_products,
    mean(overall_product_score) AS avg_score,
    count(*) FILTER (product_tier = 'HERO') AS hero_products,
    sum(if(product_tier = 'RISKY', kpis.units_sold, 0)) / sum(kpis.units_sold) AS risky_unit_share,
    quantile_disc(kpis.median_price, 0.5) AS cat_median_of_medians,
    min(kpis.median_price) AS lowest_median_price,
    max(kpis.median_price) AS highest_median_price
FROM product_kpis kpis
LEFT JOIN (FROM product_scores_by_threshold WHERE min_units = 20) USING (product_id)
GROUP BY ALL
