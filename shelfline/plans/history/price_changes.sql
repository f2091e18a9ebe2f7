SELECT later.code, later.crawl_date, later.shop, earlier.crawl_date AS previous_date,
    earlier.price_after_promotion AS old_price, later.price_after_promotion AS new_price,
    100 * (new_price - old_price)::DOUBLE / old_price AS change_percent
FROM daily_prices AS later
ASOF JOIN daily_prices AS earlier ON later.code = earlier.code
    AND later.crawl_date > earlier.crawl_date
WHERE new_price != old_price
