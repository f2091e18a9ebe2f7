WITH present AS (
    SELECT shop, crawl_date, code, min(crawl_date) OVER (PARTITION BY shop, code) AS first_date
    FROM daily_prices
),
previous AS (
    SELECT days.shop, days.crawl_date, code, true AS was_there
    FROM shop_days AS days
    JOIN present ON present.shop = days.shop AND present.crawl_date = previous_date
)
SELECT shop, crawl_date, count(first_date) AS listed,
    count(*) FILTER (first_date = crawl_date) AS added,
    count(*) FILTER (first_date < crawl_date AND was_there IS NULL) AS returned,
    count(*) FILTER (first_date IS NULL) AS dropped
FROM present
FULL JOIN previous USING (shop, crawl_date, code)
GROUP BY ALL
