-- Text is a valid time only if printing the parsed time gives the same text again.
SELECT review_id, order_id, review_score,
    if(strftime(sent, '%Y-%m-%d %X') = review_creation_date AND year(sent) > 0, sent, NULL)
        AS review_created_ts,
    if(strftime(back, '%Y-%m-%d %X') = review_answer_timestamp AND year(back) > 0, back, NULL)
        AS review_answered_ts
FROM (
    SELECT *,
        try_cast(review_creation_date AS TIMESTAMP) AS sent,
        try_cast(review_answer_timestamp AS TIMESTAMP) AS back
    FROM raw_reviews
)
