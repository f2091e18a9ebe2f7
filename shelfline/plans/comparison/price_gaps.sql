SELECT product_key, crawl_date, a.shop AS shop_a, b.shop AS shop_b, a.best_price AS price_a,
    b.best_price AS price_b, price_a - price_b AS gap, 100 * gap::DOUBLE / price_b AS gap_percent
FROM shop_offers AS a
JOIN shop_offers AS b USING (product_key, crawl_date)
WHERE a.shop < b.shop
