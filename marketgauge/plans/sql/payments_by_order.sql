SELECT order_id,
    sum(payment_value) AS payment_total,
    list_aggregate(list_sort(list_distinct(list(payment_type))), 'string_agg') AS payment_types,
    max(payment_installments) AS max_installments
FROM core_payments
GROUP BY ALL
