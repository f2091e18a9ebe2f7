SELECT product_key, shop, best_price, crawl_date,
    count(*) OVER (PARTITION BY product_key) AS shop_count
FROM current_offers
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY best_price, shop) = 1
