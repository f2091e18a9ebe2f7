-- Each shop's crawl days with the one before.
SELECT shop, crawl_date,
    lag(crawl_date) OVER (PARTITION BY shop ORDER BY crawl_date) AS previous_date
FROM daily_prices
GROUP BY shop, crawl_date
