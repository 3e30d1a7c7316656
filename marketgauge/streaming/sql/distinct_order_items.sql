SELECT DISTINCT * FROM core_order_items
