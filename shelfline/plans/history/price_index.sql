WITH ratios AS (
    SELECT shop, later.crawl_date,
        later.price_after_promotion / earlier.price_after_promotion AS ratio
    FROM shop_days
    JOIN daily_prices AS later USING (shop, crawl_date)
    JOIN daily_prices AS earlier USING (shop, code)
    WHERE earlier.crawl_date = previous_date AND ratio BETWEEN 0.25 AND 4
)
SELECT shop, crawl_date, count(ratio) AS matched, coalesce(exp(avg(ln(ratio))), 1) AS day_factor,
    100 * product(day_factor) OVER (PARTITION BY shop ORDER BY crawl_date) AS index_value
FROM shop_days
LEFT JOIN ratios USING (shop, crawl_date)
GROUP BY shop, crawl_date
