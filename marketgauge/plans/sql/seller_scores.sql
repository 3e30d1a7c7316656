SELECT seller_id, orders_served, shipments,
    60 * (1 - pr_late_rate) + 40 * pr_overall_review AS reliability_score,
    60 * (1 - pr_bad_rate) + 40 * pr_prod_review AS product_quality_score,
    100 * (1 - pr_price_index) AS pricing_fairness_score,
    70 * (1 - pr_freight_km) + 30 * pr_ship_review AS shipping_fairness_score,
    0.35 * reliability_score + 0.30 * product_quality_score + 0.20 * pricing_fairness_score
        + 0.15 * shipping_fairness_score AS overall_seller_score,
    CASE
        WHEN round(overall_seller_score, 9) >= 80 THEN 'TOP SELLER'
        WHEN round(overall_seller_score, 9) >= 40 THEN 'OK / WATCH'
        ELSE 'RISKY'
    END AS seller_tier
FROM seller_metric_ranks
