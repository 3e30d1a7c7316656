WITH said AS (
    SELECT order_id, unnest(regexp_extract_all(lower(comment), '\pL+')) AS term
    FROM (
        SELECT order_id, unnest([review_comment_title, review_comment_message]) AS comment
        FROM raw_reviews
        WHERE review_score <= 2 AND order_id IN (SELECT order_id FROM raw_order_items)
    )
), weighted AS (
    SELECT *,
        complaints * ln((SELECT count(DISTINCT order_id) FROM said) / market_complaints) AS weight
    FROM (
        SELECT seller_id, term, count(DISTINCT order_id) AS complaints
        FROM said JOIN raw_order_items USING (order_id)
        GROUP BY ALL
    )
    JOIN (SELECT term, count(DISTINCT order_id) AS market_complaints FROM said GROUP BY ALL)
        USING (term)
    WHERE complaints >= 2
)
SELECT seller_id,
    row_number() OVER (PARTITION BY seller_id ORDER BY round(weight, 9) DESC, term) AS place,
    term, complaints, market_complaints, weight
FROM weighted
QUALIFY place <= 5
