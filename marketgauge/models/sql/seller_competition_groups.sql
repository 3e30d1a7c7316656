-- Every seller starts as a group of one and takes over any smaller group id from a rival.
WITH RECURSIVE offers AS (
    SELECT DISTINCT seller_id, product_id FROM raw_order_items
), rivals AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS rival_id
    FROM offers a JOIN offers b USING (product_id)
), labels (seller_id, group_id) USING KEY (seller_id) AS (
    SELECT DISTINCT seller_id, seller_id FROM offers
    UNION ALL
    SELECT rival_id, min(news.group_id)
    FROM labels news
    JOIN rivals USING (seller_id)
    JOIN recurring.labels known ON known.seller_id = rival_id AND news.group_id < known.group_id
    GROUP BY rival_id
)
SELECT DISTINCT seller_id, group_id,
    count(DISTINCT seller_id) OVER (PARTITION BY group_id) AS group_sellers,
    count(DISTINCT product_id) OVER (PARTITION BY group_id) AS group_products,
    count(*) FILTER (sellers > 1) OVER (PARTITION BY seller_id) AS shared_products
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS sellers FROM offers)
JOIN labels USING (seller_id)
