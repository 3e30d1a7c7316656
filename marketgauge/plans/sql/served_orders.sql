SELECT DISTINCT seller_id, order_id, purchase_date, delivery_delay_days, review_score
FROM sales_mart
