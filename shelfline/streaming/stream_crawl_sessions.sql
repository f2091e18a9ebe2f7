WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
        OVER (PARTITION BY shop ORDER BY fetched_at, card_id) AS pause
    FROM (SELECT DISTINCT card_id, shop, run_id, fetched_at, error FROM raw_cards)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000)
        OVER (PARTITION BY shop ORDER BY fetched_at, card_id) AS session_no
    FROM paused
)
SELECT shop,
    make_timestamp(epoch_us(min(fetched_at))) AS session_start,
    make_timestamp(epoch_us(max(fetched_at))) AS session_end,
    count(*) AS cards,
    count(error) AS failed,
    count(DISTINCT run_id) AS runs,
    max(pause) FILTER (pause > 300000000) / 1e6 AS stall_seconds
FROM numbered
GROUP BY shop, session_no
