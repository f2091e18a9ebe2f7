SELECT product_key, count(*) AS shelves, count(*) FILTER (codes >= 2) AS mixed_shelves,
    max(codes) AS max_variants, max(highest / lowest) AS max_spread
FROM (
    SELECT product_key, count(DISTINCT code) AS codes,
        min(price_after_promotion) AS lowest, max(price_after_promotion) AS highest
    FROM daily_prices
    WHERE brand != '' AND capacity != ''
    GROUP BY product_key, shop, crawl_date
)
GROUP BY product_key
HAVING mixed_shelves > 0
