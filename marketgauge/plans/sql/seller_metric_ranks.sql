SELECT *,
    percent_rank() OVER (ORDER BY round(late_rate, 9) NULLS FIRST) AS pr_late_rate,
    percent_rank() OVER (ORDER BY round(bad_review_rate, 9) NULLS FIRST) AS pr_bad_rate,
    percent_rank() OVER (ORDER BY round(avg_price_index, 9) NULLS FIRST) AS pr_price_index,
    percent_rank() OVER (ORDER BY round(avg_freight_per_km, 9) NULLS FIRST) AS pr_freight_km,
    percent_rank() OVER (ORDER BY round(seller_overall_review, 9) NULLS FIRST) AS pr_overall_review,
    percent_rank() OVER (ORDER BY round(prod_avg_review, 9) NULLS FIRST) AS pr_prod_review,
    percent_rank() OVER (ORDER BY round(ship_avg_review, 9) NULLS FIRST) AS pr_ship_review
FROM (FROM seller_reliability WHERE orders_served >= 20)
NATURAL JOIN seller_product_quality
NATURAL JOIN seller_price_fairness
NATURAL LEFT JOIN seller_shipping_fairness
