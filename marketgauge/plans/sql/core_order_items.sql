-- Text is a valid time only if printing the parsed time gives the same text again.
SELECT order_id, order_item_id, product_id, seller_id,
    if(strftime(parsed, '%Y-%m-%d %X') = shipping_limit_date AND year(parsed) > 0, parsed, NULL)
        AS shipping_limit_ts,
    price::VARCHAR::DECIMAL(28, 9) AS price,
    freight_value::VARCHAR::DECIMAL(28, 9) AS freight_value
FROM (SELECT *, try_cast(shipping_limit_date AS TIMESTAMP) AS parsed FROM raw_order_items)
