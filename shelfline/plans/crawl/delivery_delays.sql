SELECT shop, crawl_date, count(*) AS deliveries,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOUR) AS too_late,
    avg(epoch_us(landed_at) - epoch_us(fetched_at)) / 60e6 AS mean_minutes,
    max(epoch_us(landed_at) - epoch_us(fetched_at)) / 60e6 AS max_minutes
FROM (
    SELECT DISTINCT card_id, shop, crawl_date, fetched_at, landed_at FROM raw_cards
    UNION ALL
    SELECT DISTINCT page_id, shop, crawl_date, fetched_at, landed_at FROM landed_pages
)
GROUP BY shop, crawl_date
