-- Three rows per reviewed order: its delay, its distance and its freight.
SELECT review_score,
    unnest(['delay', 'distance', 'freight']) AS driver,
    unnest([delay, distance, freight]) AS value,
    unnest([7, 250, 10]) AS band_width
FROM reviewed_orders
