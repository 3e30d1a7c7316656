-- RFM scores within three populations: customer records, people, and the records of 90 days ago.
WITH memberships AS (
    SELECT 'records' AS population, customer_id AS buyer, * FROM valued_orders
    UNION ALL
    SELECT 'people', customer_unique_id, placed.*
    FROM valued_orders placed LEFT JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'earlier', customer_id, * FROM valued_orders
    QUALIFY purchase_date <= max(purchase_date) OVER () - 90
), totals AS (
    SELECT population, buyer,
        count(DISTINCT customer_id) AS customer_records,
        max(max(purchase_date)) OVER (PARTITION BY population) - max(purchase_date) AS recency_days,
        count(*) AS freq_orders,
        sum(revenue) AS monetary
    FROM memberships
    GROUP BY population, buyer
)
SELECT *,
    100 * (1 - percent_rank() OVER (peers ORDER BY recency_days)) AS recency_score,
    100 * percent_rank() OVER (peers ORDER BY freq_orders) AS frequency_score,
    100 * percent_rank() OVER (peers ORDER BY monetary NULLS FIRST) AS monetary_score,
    0.4 * recency_score + 0.3 * frequency_score + 0.3 * monetary_score AS customer_value_score,
    CASE
        WHEN round(customer_value_score, 9) >= 80 THEN 'VIP'
        WHEN round(customer_value_score, 9) >= 60 THEN 'Loyal'
        WHEN round(customer_value_score, 9) >= 40 THEN 'Active'
        ELSE 'At Risk'
    END AS customer_segment
FROM totals
WHERE buyer IS NOT NULL
WINDOW peers AS (PARTITION BY population)
