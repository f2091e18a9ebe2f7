SELECT product_key, shop, crawl_date, min(brand) AS brand, min(capacity) AS capacity,
    min(packing) AS packing,
    min(price_after_promotion) AS best_price, count(DISTINCT code) AS listings
FROM accepted_cards
WHERE brand != '' AND capacity != '' AND price_after_promotion > 0
GROUP BY product_key, shop, crawl_date
