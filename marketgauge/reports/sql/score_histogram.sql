WITH bins AS (
    SELECT score_table, unnest(range(0, 100, 5)) AS bin_start
    FROM unnest(['seller_scores', 'product_scores', 'customer_scores']) names (score_table)
), binned AS (
    SELECT score_table, least(95, 5 * floor(round(score, 9) / 5))::BIGINT AS bin_start, entity_id
    FROM all_scores
)
SELECT score_table, bin_start,
    count(entity_id) AS members,
    sum(members) OVER (whole ORDER BY bin_start) / nullif(sum(members) OVER whole, 0)
        AS cumulative_share
FROM bins
NATURAL LEFT JOIN binned
GROUP BY score_table, bin_start
WINDOW whole AS (PARTITION BY score_table)
