SELECT sale.*,
    2 * 6371.01 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
    )) AS distance_km
FROM sales_mart sale
LEFT JOIN route_ends a ON a.side = 'customer' AND a.id = sale.customer_id
LEFT JOIN route_ends b ON b.side = 'seller' AND b.id = sale.seller_id
