SELECT ifnull(earlier.customer_segment, 'New') AS from_segment,
    present.customer_segment AS to_segment,
    count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY from_segment) AS share,
    sum(present.monetary) AS monetary
FROM customer_scores present
LEFT JOIN buyer_scores earlier ON earlier.population = 'earlier' AND earlier.buyer = customer_id
GROUP BY from_segment, to_segment
