WITH known AS (
    SELECT seller_id, metric,
        percent_rank() OVER (PARTITION BY metric ORDER BY round(value, 9)) AS place
    FROM (
        UNPIVOT seller_metric_ranks
        ON late_rate, seller_overall_review, bad_review_rate, prod_avg_review, avg_price_index,
            avg_freight_per_km, ship_avg_review
        INTO NAME metric VALUE value
    )
), ranked AS (
    SELECT seller_id, map(list(metric), list(place)) AS pr FROM known GROUP BY ALL
)
SELECT seller_id,
    7 - cardinality(pr)::BIGINT AS null_metrics,
    60 * (1 - ifnull(pr['late_rate'], 0.5)) + 40 * ifnull(pr['seller_overall_review'], 0.5)
        AS reliability_score,
    60 * (1 - ifnull(pr['bad_review_rate'], 0.5)) + 40 * ifnull(pr['prod_avg_review'], 0.5)
        AS product_quality_score,
    100 * (1 - ifnull(pr['avg_price_index'], 0.5)) AS pricing_fairness_score,
    70 * (1 - ifnull(pr['avg_freight_per_km'], 0.5)) + 30 * ifnull(pr['ship_avg_review'], 0.5)
        AS shipping_fairness_score,
    0.35 * reliability_score + 0.30 * product_quality_score + 0.20 * pricing_fairness_score
        + 0.15 * shipping_fairness_score AS overall_seller_score,
    CASE
        WHEN round(overall_seller_score, 9) >= 80 THEN 'TOP SELLER'
        WHEN round(overall_seller_score, 9) >= 40 THEN 'OK / WATCH'
        ELSE 'RISKY'
    END AS seller_tier,
    standard_tier
FROM ranked
NATURAL JOIN (SELECT seller_id, seller_tier AS standard_tier FROM seller_scores)
