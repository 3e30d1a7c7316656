WITH kpis AS (
    SELECT quarter_start, product_id, category_en,
        count(*) AS units_sold,
        quantile_disc(price, 0.5) AS median_price,
        mean(review_score) AS review,
        count(*) FILTER (review_score <= 2) / count(*) AS bad,
        mean(delivery_delay_days) AS delay,
        count(*) FILTER (delivery_delay_days > 0) / count(*) AS late,
        mean(freight_value::DOUBLE / distance_km) FILTER (distance_km > 0) AS freight
    FROM (
        SELECT DISTINCT date_trunc('quarter', purchase_date)::DATE AS quarter_start
        FROM orders_enriched
    )
    JOIN sales_with_distance ON purchase_date >= quarter_start - INTERVAL 9 MONTH
        AND purchase_date < quarter_start + INTERVAL 3 MONTH
    GROUP BY ALL
), priced AS (
    SELECT *,
        quantile_disc(median_price, 0.5) FILTER (category_en IS NOT NULL)
            OVER (PARTITION BY quarter_start, category_en) AS category_price,
        median_price::DOUBLE / nullif(category_price, 0)::DOUBLE AS dearness
    FROM kpis
), scored AS (
    SELECT quarter_start, product_id, units_sold,
        round(
            15 * percent_rank() OVER (peers ORDER BY units_sold)
            + 21 * (1 - percent_rank() OVER (peers ORDER BY round(bad, 9)))
            + 14 * percent_rank() OVER (peers ORDER BY round(review, 9) NULLS FIRST)
            + 12 * (1 - percent_rank() OVER (peers ORDER BY round(delay, 9) NULLS FIRST))
            + 8 * (1 - percent_rank() OVER (peers ORDER BY round(late, 9)))
            + 20 * (1 - percent_rank() OVER (peers ORDER BY round(dearness, 9) NULLS FIRST))
            + 10 * (1 - percent_rank() OVER (peers ORDER BY round(freight, 9) NULLS FIRST)),
            9
        ) AS score,
        CASE
            WHEN score >= 80 THEN 'HERO'
            WHEN score >= 60 THEN 'STRONG'
            WHEN score >= 40 THEN 'NICHE'
            ELSE 'RISKY'
        END AS product_tier
    FROM priced
    WHERE units_sold >= 20
    WINDOW peers AS (PARTITION BY quarter_start)
)
SELECT present.quarter_start, present.product_id, present.units_sold,
    round(present.score::DECIMAL(18, 9), 2)::DOUBLE AS overall_product_score,
    present.product_tier, earlier.product_tier AS previous_tier
FROM scored present
LEFT JOIN scored earlier ON earlier.product_id = present.product_id
    AND earlier.quarter_start = present.quarter_start - INTERVAL 3 MONTH
