SELECT product_key, crawl_date, count(*) AS shop_count,
    string_agg(shop, ',' ORDER BY shop) AS shop_list,
    min(best_price) AS min_price, max(best_price) AS max_price
FROM shop_offers
GROUP BY ALL
