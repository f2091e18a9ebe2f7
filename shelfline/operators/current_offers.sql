SELECT * FROM shop_offers QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY product_key, shop)
