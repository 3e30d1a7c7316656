WITH purchases AS (
    SELECT * FROM orders_enriched JOIN core_customers USING (customer_id)
), firsts AS (
    SELECT DISTINCT ON (customer_unique_id) * FROM purchases ORDER BY order_purchase_ts, order_id
), people AS (
    SELECT delivery_delay_days > 0 AS first_late, review_score <= 2 AS first_bad_review,
        (
            SELECT min(later.purchase_date) FROM purchases later
            WHERE later.customer_unique_id = firsts.customer_unique_id
                AND later.purchase_date > firsts.purchase_date
        ) AS return_date,
        purchase_date
    FROM firsts
    LEFT JOIN reviews_latest USING (order_id)
), steps AS (
    SELECT first_late, first_bad_review, days,
        sum(count(*)) OVER (PARTITION BY first_late, first_bad_review ORDER BY days DESC)::BIGINT
            AS people_left,
        count(return_date) AS returned
    FROM (
        SELECT *,
            coalesce(return_date, (SELECT max(purchase_date) FROM orders_enriched)) - purchase_date
                AS days
        FROM people
    )
    GROUP BY first_late, first_bad_review, days
)
SELECT *,
    1 - product(1 - returned / people_left)
        OVER (PARTITION BY first_late, first_bad_review ORDER BY days) AS return_share
FROM steps
