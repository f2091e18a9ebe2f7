WITH moves AS (
    SELECT product_key, shop, crawl_date,
        sign(best_price - lag(best_price) OVER (PARTITION BY product_key, shop ORDER BY crawl_date))
            AS direction
    FROM shop_offers
    QUALIFY direction != 0
),
lags AS (
    SELECT leader, own.shop AS follower, (
        SELECT min(own.crawl_date - earlier.crawl_date)
        FROM moves AS earlier
        WHERE earlier.shop = leader AND earlier.product_key = own.product_key
            AND earlier.direction = own.direction AND own.crawl_date - earlier.crawl_date BETWEEN 1
                AND 3
    ) AS lag_days
    FROM moves AS own
    JOIN (SELECT DISTINCT shop AS leader FROM moves) ON leader != own.shop
)
SELECT leader, follower, count(*) AS moves, count(lag_days) AS followed,
    avg(lag_days) AS mean_lag_days
FROM lags
GROUP BY ALL
