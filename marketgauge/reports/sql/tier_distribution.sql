SELECT score_table, tier,
    count(*) AS members,
    members / sum(members) OVER (PARTITION BY score_table) AS share,
    min(score) AS min_score, mean(score) AS avg_score, max(score) AS max_score
FROM all_scores
GROUP BY score_table, tier
