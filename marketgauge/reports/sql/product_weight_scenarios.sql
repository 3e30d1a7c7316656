WITH standard AS (
    SELECT * EXCLUDE (product_tier), product_tier AS base_tier,
        percent_rank() OVER (ORDER BY revenue NULLS FIRST) AS pr_revenue
    FROM (FROM product_scores_by_threshold WHERE min_units = 20)
    NATURAL JOIN (SELECT product_id, sum(price) AS revenue FROM sales_mart GROUP BY ALL)
)
SELECT scenario, product_id,
    list_dot_product(
        [
            if(scenario = 'revenue', popularity_score / 2 + 50 * pr_revenue, popularity_score),
            satisfaction_score, delivery_score, price_position_score, shipping_score
        ],
        CASE scenario
            WHEN 'equal' THEN [0.20, 0.20, 0.20, 0.20, 0.20]
            WHEN 'quality' THEN [0.05, 0.50, 0.30, 0.10, 0.05]
            ELSE [0.15, 0.35, 0.20, 0.20, 0.10]
        END
    ) AS score,
    CASE
        WHEN round(score, 9) >= 80 THEN 'HERO'
        WHEN round(score, 9) >= 60 THEN 'STRONG'
        WHEN round(score, 9) >= 40 THEN 'NICHE'
        ELSE 'RISKY'
    END AS product_tier,
    product_tier <> base_tier AS tier_changed
FROM (SELECT *, unnest(['base', 'equal', 'quality', 'revenue']) AS scenario FROM standard)
