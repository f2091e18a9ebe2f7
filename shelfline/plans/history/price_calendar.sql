WITH calendar AS (
    SELECT code,
        unnest(generate_series(min(crawl_date), max(crawl_date), INTERVAL 1 DAY))::DATE
            AS price_date
    FROM daily_prices
    GROUP BY code
)
SELECT calendar.code, price_date, price_after_promotion AS shelf_price,
    (price_date - crawl_date)::INT AS age_days,
    min(shelf_price) OVER past_week AS low_7d, avg(shelf_price) OVER past_week AS mean_7d
FROM calendar
ASOF JOIN daily_prices AS days ON calendar.code = days.code AND price_date >= crawl_date
WINDOW past_week AS (PARTITION BY calendar.code ORDER BY price_date RANGE INTERVAL 6 DAY PRECEDING)
