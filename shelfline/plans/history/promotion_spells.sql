WITH days AS (
    SELECT *, lag(crawl_date) OVER (PARTITION BY code ORDER BY crawl_date) IS DISTINCT
    FROM crawl_date - 1 AS opens
    FROM daily_prices
    WHERE price > price_after_promotion
)
SELECT code, min(crawl_date) AS start_date, max(crawl_date) AS end_date,
    count(*)::INT AS length_days,
    min(price_after_promotion) AS lowest_price,
    max(100 * (price - price_after_promotion)::DOUBLE / price) AS max_discount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY code ORDER BY crawl_date) AS spell FROM days)
GROUP BY code, spell
