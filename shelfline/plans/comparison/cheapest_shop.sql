SELECT product_key, crawl_date, shop, best_price,
    lead(shop) OVER by_price AS next_shop, lead(best_price) OVER by_price AS next_price
FROM shop_offers
WINDOW by_price AS (PARTITION BY product_key, crawl_date ORDER BY best_price, shop)
QUALIFY row_number() OVER by_price = 1
