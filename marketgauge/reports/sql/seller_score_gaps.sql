SELECT DISTINCT ON (seller_id) seller_id, overall_seller_score, seller_tier,
    CASE seller_tier WHEN 'RISKY' THEN 40 WHEN 'OK / WATCH' THEN 80 END - overall_seller_score
        AS points_to_next_tier,
    weakest_metric, metric_value, round(points, 9) AS points_lost
FROM seller_scores
JOIN seller_metric_ranks USING (seller_id),
LATERAL (VALUES
    ('late_rate', late_rate, 21 * pr_late_rate),
    ('seller_overall_review', seller_overall_review, 14 * (1 - pr_overall_review)),
    ('bad_review_rate', bad_review_rate, 18 * pr_bad_rate),
    ('prod_avg_review', prod_avg_review, 12 * (1 - pr_prod_review)),
    ('avg_price_index', avg_price_index, 20 * pr_price_index),
    ('avg_freight_per_km', avg_freight_per_km, 10.5 * pr_freight_km),
    ('ship_avg_review', ship_avg_review, 4.5 * (1 - pr_ship_review))
) losses (weakest_metric, metric_value, points)
ORDER BY points_lost DESC, weakest_metric DESC
