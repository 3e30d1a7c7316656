-- Unrounded scores and the tier under each evidence threshold.
SELECT min_units, product_id, units_sold,
    100 * pr_units AS popularity_score,
    60 * (1 - pr_bad_rate) + 40 * pr_avg_review AS satisfaction_score,
    60 * (1 - pr_delay) + 40 * (1 - pr_late_rate) AS delivery_score,
    100 * (1 - pr_price_pos) AS price_position_score,
    100 * (1 - pr_freight_km) AS shipping_score,
    0.15 * popularity_score + 0.35 * satisfaction_score + 0.20 * delivery_score
        + 0.20 * price_position_score + 0.10 * shipping_score AS overall_product_score,
    CASE
        WHEN round(overall_product_score, 9) >= 80 THEN 'HERO'
        WHEN round(overall_product_score, 9) >= 60 THEN 'STRONG'
        WHEN round(overall_product_score, 9) >= 40 THEN 'NICHE'
        ELSE 'RISKY'
    END AS product_tier
FROM product_ranks_by_threshold
