SELECT seller_id, date_trunc('week', review_answered_ts)::DATE AS week_start,
    count(*) AS reviews,
    count(*) FILTER (review_score <= 2) AS bad_reviews,
    reviews >= 3 AND bad_reviews >= reviews / 2 AS alert
FROM (SELECT DISTINCT * EXCLUDE (review_created_ts) FROM core_reviews)
NATURAL JOIN (SELECT DISTINCT order_id, seller_id FROM raw_order_items)
WHERE review_score IS NOT NULL AND review_answered_ts IS NOT NULL
GROUP BY seller_id, week_start
