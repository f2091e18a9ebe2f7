WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY crawl_date)
        - row_number() OVER (PARTITION BY code, price, price_after_promotion ORDER BY crawl_date)
            AS stretch
    FROM daily_prices
)
SELECT code, min(crawl_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to,
    price, price_after_promotion, count(*) AS days_seen
FROM days
GROUP BY code, price, price_after_promotion, stretch
