SELECT coalesce(shop, '(all)') AS shop, coalesce(brand, '(all)') AS brand, count(*) AS listing_days,
    count(DISTINCT code) AS listings,
    count(*) FILTER (price > price_after_promotion) AS discounted_days,
    avg(100 * (price - price_after_promotion)::DOUBLE / price)
        FILTER (price > price_after_promotion) AS mean_discount
FROM daily_prices AS days
GROUP BY CUBE (days.shop, days.brand)
