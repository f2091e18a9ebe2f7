WITH seen AS (
    SELECT run_id, shop, epoch_us(fetched_at) AS stop FROM raw_cards
    UNION SELECT run_id, shop, epoch_us(fetched_at) FROM landed_pages
),
stalls AS (
    SELECT run_id, shop, 'pause' AS kind,
        lag(stop) OVER (PARTITION BY run_id, shop ORDER BY stop) AS opened, stop AS closed
    FROM seen
    QUALIFY closed - opened > 300000000
    UNION
    SELECT run_id, shop, 'no_answer', epoch_us(started_at), epoch_us(started_at) + 3600000000
    FROM resolve_sources
    JOIN crawl_runs USING (run_id)
    ANTI JOIN seen USING (run_id, shop)
    WHERE known
),
steps AS (
    SELECT shop AS fetched, stop,
        lag(stop) OVER (PARTITION BY shop ORDER BY stop) AS shop_start,
        lag(stop) OVER (ORDER BY stop) AS crawler_start
    FROM seen
)
SELECT run_id, shop, kind,
    make_timestamp(opened) AS stall_start,
    make_timestamp(closed) AS stall_end,
    (closed - opened) / 1e6 AS stall_seconds,
    sum(if(fetched = shop AND stop - shop_start <= 300000000 AND shop_start < closed,
        least(stop, closed) - greatest(shop_start, opened), 0)) / (closed - opened) AS shop_busy,
    sum(if(stop - crawler_start <= 300000000 AND crawler_start < closed,
        least(stop, closed) - greatest(crawler_start, opened), 0)) / (closed - opened)
        AS crawler_busy,
    CASE
        WHEN bool_or(stop < closed AND fetched = shop) THEN 'run'
        WHEN bool_or(stop < closed) THEN 'shop'
        ELSE 'crawler'
    END AS cause
FROM stalls
LEFT JOIN steps ON stop > opened AND stop < closed + 300000000
GROUP BY run_id, shop, kind, opened, closed
