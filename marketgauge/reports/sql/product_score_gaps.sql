SELECT DISTINCT ON (product_id) product_id, overall_product_score, product_tier,
    CASE product_tier WHEN 'RISKY' THEN 40 WHEN 'NICHE' THEN 60 WHEN 'STRONG' THEN 80 END
        - overall_product_score AS points_to_next_tier,
    weakest_metric, metric_value, round(points, 9) AS points_lost
FROM (FROM product_scores_by_threshold WHERE min_units = 20)
JOIN product_metric_ranks USING (product_id, units_sold),
LATERAL (VALUES
    ('units_sold', units_sold::DOUBLE, 15 * (1 - pr_units)),
    ('bad_review_rate', bad_review_rate, 21 * pr_bad_rate),
    ('avg_review', avg_review, 14 * (1 - pr_avg_review)),
    ('avg_delay_days', avg_delay_days, 12 * pr_delay),
    ('late_rate', late_rate, 8 * pr_late_rate),
    ('price_position', price_position, 20 * pr_price_pos),
    ('avg_freight_per_km', avg_freight_per_km, 10 * pr_freight_km)
) losses (weakest_metric, metric_value, points)
ORDER BY points_lost DESC, weakest_metric DESC
