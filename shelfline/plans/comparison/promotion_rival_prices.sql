WITH days AS (
    SELECT *,
        coalesce(lag(crawl_date) OVER series != crawl_date - 1
            OR lag(best_price) OVER series != best_price, true) AS opens
    FROM shop_offers
    WINDOW series AS (PARTITION BY product_key, shop ORDER BY crawl_date)
),
periods AS (
    SELECT product_key, shop AS rival_shop, min(crawl_date) AS rival_start,
        max(crawl_date) AS rival_end, min(best_price) AS rival_price
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY product_key, shop ORDER BY crawl_date) AS run
        FROM days
    )
    GROUP BY product_key, shop, run
)
SELECT spells.code, start_date, end_date, shop, opening.product_key, lowest_price,
    rival_shop, rival_start, rival_end, rival_price,
    (least(end_date, rival_end) - greatest(start_date, rival_start) + 1)::INT AS overlap_days,
    rival_price < lowest_price AS undercut
FROM promotion_spells AS spells
JOIN closing_cards AS opening ON opening.code = spells.code AND crawl_date = start_date
JOIN periods ON periods.product_key = opening.product_key AND rival_shop != shop
    AND rival_start <= end_date AND start_date <= rival_end
WHERE brand != '' AND capacity != ''
