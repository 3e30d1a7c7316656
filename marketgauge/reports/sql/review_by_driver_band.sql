SELECT driver, (ceil(value / band_width) * band_width)::BIGINT AS band_end,
    count(*) AS orders,
    mean(review_score) AS avg_review,
    count(*) FILTER (review_score <= 2) / count(*) AS bad_review_rate
FROM review_observations
GROUP BY ALL
