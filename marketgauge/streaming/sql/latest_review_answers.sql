SELECT DISTINCT ON (order_id) order_id, review_id, review_score, review_answered_ts
FROM core_reviews
ORDER BY review_answered_ts DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST
