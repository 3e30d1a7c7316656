SELECT customer_id, last_purchase, freq_orders, monetary FROM customer_rfm
