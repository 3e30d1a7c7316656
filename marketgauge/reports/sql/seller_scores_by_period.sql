-- Seller scores for the year up to each quarter, and for all orders but the last 180 days' (the
-- period without a quarter).
WITH periods AS (
    SELECT DISTINCT date_trunc('quarter', purchase_date)::DATE AS quarter_start,
        quarter_start - INTERVAL 9 MONTH AS first_day,
        quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS last_day
    FROM orders_enriched
    UNION ALL
    SELECT NULL, min(purchase_date), max(purchase_date) - 180 FROM orders_enriched
), units AS (
    SELECT *,
        row_number() OVER (PARTITION BY quarter_start, seller_id, order_id) = 1 AS for_order,
        row_number() OVER offer = 1 AS for_offer,
        mean(price) OVER offer / nullif(quantile_disc(price, 0.5) OVER market, 0)::DOUBLE
            AS dearness
    FROM sales_with_distance
    JOIN periods ON purchase_date BETWEEN first_day AND last_day
    WINDOW offer AS (PARTITION BY quarter_start, product_id, seller_id),
        market AS (PARTITION BY quarter_start, product_id)
), sellers AS (
    SELECT quarter_start, seller_id,
        count(*) FILTER (for_order) AS orders_served,
        round(count(*) FILTER (for_order AND delivery_delay_days > 0) / orders_served, 9) AS late,
        round(mean(review_score) FILTER (for_order), 9) AS order_stars,
        round(count(*) FILTER (review_score <= 2) / count(*), 9) AS bad,
        round(mean(review_score), 9) AS unit_stars,
        round(mean(dearness) FILTER (for_offer), 9) AS dear,
        round(mean(freight_value::DOUBLE / distance_km) FILTER (distance_km > 0), 9) AS freight,
        round(mean(review_score) FILTER (distance_km >= 0), 9) AS shipped_stars
    FROM units
    GROUP BY quarter_start, seller_id
    HAVING orders_served >= 20
), scored AS (
    SELECT quarter_start, seller_id, orders_served,
        0.35 * 60 * (1 - percent_rank() OVER (peers ORDER BY late NULLS FIRST))
        + 0.35 * 40 * percent_rank() OVER (peers ORDER BY order_stars NULLS FIRST)
        + 0.30 * 60 * (1 - percent_rank() OVER (peers ORDER BY bad NULLS FIRST))
        + 0.30 * 40 * percent_rank() OVER (peers ORDER BY unit_stars NULLS FIRST)
        + 0.20 * 100 * (1 - percent_rank() OVER (peers ORDER BY dear NULLS FIRST))
        + 0.15 * 70 * (1 - percent_rank() OVER (peers ORDER BY freight NULLS FIRST))
        + 0.15 * 30 * percent_rank() OVER (peers ORDER BY shipped_stars NULLS FIRST)
            AS overall_seller_score
    FROM sellers
    WINDOW peers AS (PARTITION BY quarter_start)
)
SELECT *,
    CASE
        WHEN round(overall_seller_score, 9) >= 80 THEN 'TOP SELLER'
        WHEN round(overall_seller_score, 9) >= 40 THEN 'OK / WATCH'
        ELSE 'RISKY'
    END AS seller_tier
FROM scored
