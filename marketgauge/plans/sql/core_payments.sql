SELECT *
    REPLACE (payment_value::VARCHAR::DECIMAL(28, 9) AS payment_value)
    RENAME (payment_sequential AS payment_seq)
FROM raw_payments
