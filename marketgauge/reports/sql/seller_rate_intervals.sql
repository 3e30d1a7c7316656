-- The bounds are the two roots p of (rate - p)^2 = z^2 * p * (1 - p) / orders, at 99% confidence.
WITH outcomes AS (
    SELECT seller_id, 'late' AS trouble, delivery_delay_days > 0 AS happened FROM served_orders
    UNION ALL
    SELECT seller_id, 'bad_review', review_score <= 2 FROM served_orders
), rates AS (
    SELECT seller_id, trouble, count(*) AS orders, count(*) FILTER (happened) AS cases,
        cases / orders AS rate,
        sum(cases) OVER (PARTITION BY trouble) / sum(orders) OVER (PARTITION BY trouble)
            AS market_rate,
        1 + 2.5758293035489 ** 2 / orders AS a,
        2 * rate + a - 1 AS b
    FROM outcomes
    GROUP BY seller_id, trouble
)
SELECT seller_id, trouble, orders, rate,
    (b - sqrt(b * b - 4 * a * rate * rate)) / 2 / a AS lowest_rate,
    (b + sqrt(b * b - 4 * a * rate * rate)) / 2 / a AS highest_rate,
    market_rate,
    CASE
        WHEN round(lowest_rate - market_rate, 9) > 0 THEN 'worse'
        WHEN round(highest_rate - market_rate, 9) < 0 THEN 'better'
        ELSE 'unclear'
    END AS finding
FROM rates
