SELECT * EXCLUDE (population, customer_records) RENAME (buyer AS customer_id)
FROM buyer_scores
WHERE population = 'records'
