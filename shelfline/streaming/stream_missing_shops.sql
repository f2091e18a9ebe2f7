SELECT DISTINCT run_id, shop, category_id,
    make_timestamp(epoch_us(started_at)) + INTERVAL 1 HOUR AS deadline
FROM resolve_sources AS request
JOIN crawl_runs USING (run_id)
WHERE known AND NOT EXISTS (
    SELECT 1
    FROM (
        SELECT run_id, shop, landed_at FROM raw_cards UNION ALL SELECT run_id, shop, landed_at
        FROM landed_pages
    )
    WHERE run_id = request.run_id AND shop = request.shop
        AND landed_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
)
