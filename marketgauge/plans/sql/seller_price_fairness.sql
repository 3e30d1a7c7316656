SELECT seller_id, mean(price_index) AS avg_price_index
FROM seller_product_prices
GROUP BY ALL
