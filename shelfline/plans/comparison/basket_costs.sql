WITH weekly AS (
    SELECT date_trunc('week', crawl_date)::DATE AS week_start, product_key, shop,
        avg(best_price) AS price
    FROM shop_offers
    WHERE best_price < 10000000
    GROUP BY ALL
),
basket AS (
    SELECT *
    FROM weekly
    QUALIFY count(*) OVER (PARTITION BY week_start, product_key)
        = count(DISTINCT shop) OVER (PARTITION BY week_start)
)
SELECT week_start, shop, count(*) AS products, sum(price) AS cost,
    100 * (cost / min(cost) OVER (PARTITION BY week_start) - 1) AS extra_percent
FROM basket
GROUP BY week_start, shop
