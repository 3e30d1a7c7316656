SELECT seller_id,
    count(*) AS units_sold,
    mean(review_score) AS prod_avg_review,
    count(*) FILTER (review_score <= 2) / count(*) AS bad_review_rate
FROM raw_order_items
NATURAL LEFT JOIN reviews_latest
GROUP BY ALL
