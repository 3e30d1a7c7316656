WITH ranked AS (
    SELECT *,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank
    FROM review_observations
    WHERE value IS NOT NULL
    WINDOW by_value AS (PARTITION BY driver ORDER BY value),
        by_score AS (PARTITION BY driver ORDER BY review_score)
), measured AS (
    SELECT driver, count(value) AS orders,
        least(count(DISTINCT value), count(DISTINCT review_score)) > 1 AS both_vary,
        corr(value, review_score) AS of_values,
        corr(value_rank, score_rank) AS of_ranks
    FROM unnest(['delay', 'distance', 'freight']) names (driver)
    NATURAL LEFT JOIN ranked
    GROUP BY driver
)
SELECT driver, orders,
    if(both_vary, of_values, NULL) AS pearson, if(both_vary, of_ranks, NULL) AS spearman
FROM measured
