SELECT *, median_price::DOUBLE / nullif(cat_median_of_medians, 0)::DOUBLE AS price_position
FROM (
    SELECT *,
        quantile_disc(median_price, 0.5) FILTER (category_en IS NOT NULL)
            OVER (PARTITION BY category_en) AS cat_median_of_medians
    FROM (
        SELECT product_id, category_en, quantile_disc(price, 0.5) AS median_price
        FROM sales_mart
        GROUP BY ALL
    )
)
