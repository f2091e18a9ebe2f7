WITH weekly AS (SELECT *, date_trunc('week', crawl_date)::DATE AS week_start FROM shop_offers),
common AS (
    SELECT week_start, product_key, count(DISTINCT shop) AS rival_count,
        min(best_price) AS lowest_price
    FROM weekly
    GROUP BY ALL
    HAVING rival_count >= 2
)
SELECT week_start, shop, product_key, rival_count, lowest_price
FROM common
JOIN (SELECT DISTINCT week_start, shop FROM weekly) USING (week_start)
ANTI JOIN weekly USING (week_start, shop, product_key)
