SELECT spell.code, start_date, opening.price AS struck_price,
    opening.price_after_promotion AS sale_price,
    count(*) AS days_before, max(earlier.price_after_promotion) AS highest_before,
    100 * (highest_before - sale_price)::DOUBLE / highest_before AS real_discount
FROM promotion_spells AS spell
JOIN daily_prices AS opening ON opening.code = spell.code AND opening.crawl_date = start_date
JOIN daily_prices AS earlier ON earlier.code = spell.code
    AND start_date - earlier.crawl_date BETWEEN 1 AND 14
GROUP BY spell.code, start_date, struck_price, sale_price
HAVING days_before >= 3 AND struck_price > highest_before
