SELECT * EXCLUDE (population) RENAME (buyer AS customer_unique_id)
FROM buyer_scores
WHERE population = 'people'
