WITH placed AS (
    SELECT *,
        date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_unique_id))::DATE
            AS cohort_month
    FROM valued_orders
    NATURAL JOIN raw_customers
)
SELECT cohort_month,
    date_diff('month', cohort_month, purchase_date) AS months_since,
    count(DISTINCT customer_unique_id) AS active_people,
    cohort_people,
    active_people / cohort_people AS retention,
    sum(revenue) AS revenue
FROM placed
NATURAL JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_people
    FROM placed
    GROUP BY ALL
)
GROUP BY cohort_month, months_since, cohort_people
