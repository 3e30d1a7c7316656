SELECT product_id, seller_id, price, count(*) AS units, market_median_price,
    price::DOUBLE / market_median_price::DOUBLE AS price_factor,
    sum(price - market_median_price)::DOUBLE AS excess_revenue
FROM core_order_items
JOIN seller_product_prices USING (product_id, seller_id)
WHERE market_median_price > 0
    AND (price >= 20 * market_median_price OR 20 * price <= market_median_price)
GROUP BY product_id, seller_id, price, market_median_price
