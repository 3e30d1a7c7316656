WITH observed AS (
    UNPIVOT (
        SELECT date_trunc('month', purchase_date)::DATE AS own_month, price::DOUBLE AS price,
            delivery_delay_days::DOUBLE AS delivery_delay_days,
            review_score::DOUBLE AS review_score,
            round(freight_value::DOUBLE / nullif(distance_km, 0), 9) AS freight_per_km
        FROM sales_with_distance
    )
    ON COLUMNS(* EXCLUDE own_month) INTO NAME metric VALUE value
), sided AS (
    SELECT month_start, metric, value, own_month = month_start AS is_own
    FROM (SELECT DISTINCT own_month AS month_start FROM observed)
    JOIN observed ON own_month BETWEEN month_start - INTERVAL 12 MONTH AND month_start
), gaps AS (
    SELECT *,
        count(*) FILTER (is_own) OVER so_far / count(*) FILTER (is_own) OVER whole
            - count(*) FILTER (NOT is_own) OVER so_far / count(*) FILTER (NOT is_own) OVER whole
            AS gap
    FROM sided
    WINDOW whole AS (PARTITION BY month_start, metric), so_far AS (whole ORDER BY value)
)
SELECT month_start, metric,
    count(*) FILTER (is_own) AS month_values,
    count(*) FILTER (NOT is_own) AS baseline_values,
    quantile_disc(value, 0.5) FILTER (is_own) AS month_median,
    quantile_disc(value, 0.5) FILTER (NOT is_own) AS baseline_median,
    max(abs(gap)) AS drift
FROM gaps
GROUP BY ALL
HAVING month_values > 0 AND baseline_values > 0
