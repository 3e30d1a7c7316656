SELECT seller_id, product_id,
    count(*) AS units_sold_product,
    mean(price) AS seller_avg_price,
    market_median_price,
    mean(price) / nullif(market_median_price, 0)::DOUBLE AS price_index
FROM (
    SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS market_median_price
    FROM core_order_items
)
GROUP BY seller_id, product_id, market_median_price
