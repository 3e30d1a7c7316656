WITH timed AS (
    SELECT seller_id, delivery_delay_days,
        date_diff('microsecond', min(shipping_limit_ts), delivered_carrier_ts) / 3.6e9 AS hours_over
    FROM core_order_items
    NATURAL JOIN orders_enriched
    GROUP BY seller_id, order_id, delivered_carrier_ts, delivery_delay_days
)
SELECT seller_id,
    count(*) AS handovers,
    count(*) FILTER (hours_over > 0) AS missed_handovers,
    count(*) FILTER (hours_over > 0 AND delivery_delay_days > 0) AS late_after_missed,
    count(*) FILTER (hours_over <= 0 AND delivery_delay_days > 0) AS late_after_kept,
    mean(hours_over) FILTER (hours_over > 0) AS avg_hours_over
FROM timed
WHERE hours_over IS NOT NULL
GROUP BY ALL
