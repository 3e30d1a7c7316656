SELECT present.*, earlier.seller_tier AS previous_tier
FROM seller_scores_by_period present
LEFT JOIN seller_scores_by_period earlier
    ON earlier.seller_id = present.seller_id
    AND earlier.quarter_start = present.quarter_start - INTERVAL 3 MONTH
WHERE present.quarter_start IS NOT NULL
