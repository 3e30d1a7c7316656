-- The scored metrics, ranked among the products that reach each evidence threshold.
SELECT min_units, product_id, units_sold, avg_review, bad_review_rate, avg_delay_days, late_rate,
    price_position, avg_freight_per_km,
    percent_rank() OVER (peers ORDER BY units_sold) AS pr_units,
    percent_rank() OVER (peers ORDER BY round(avg_review, 9) NULLS FIRST) AS pr_avg_review,
    percent_rank() OVER (peers ORDER BY round(bad_review_rate, 9) NULLS FIRST) AS pr_bad_rate,
    percent_rank() OVER (peers ORDER BY round(avg_delay_days, 9) NULLS FIRST) AS pr_delay,
    percent_rank() OVER (peers ORDER BY round(late_rate, 9) NULLS FIRST) AS pr_late_rate,
    percent_rank() OVER (peers ORDER BY round(price_position, 9) NULLS FIRST) AS pr_price_pos,
    percent_rank() OVER (peers ORDER BY round(avg_freight_per_km, 9) NULLS FIRST) AS pr_freight_km
FROM (SELECT *, unnest([1, 5, 20, 50])::BIGINT AS min_units FROM product_kpis)
JOIN product_price_position USING (product_id)
WHERE units_sold >= min_units
WINDOW peers AS (PARTITION BY min_units)
