SELECT product_key, min(crawl_date) AS oldest_date, max(crawl_date) AS newest_date,
    max(best_price) FILTER (shop = 'tamzi') AS tamzi,
    max(best_price) FILTER (shop = 'orvux') AS orvux,
    max(best_price) FILTER (shop = 'pelko') AS pelko,
    max(best_price) FILTER (shop = 'hunvi') AS hunvi,
    max(best_price) FILTER (shop = 'celdo') AS celdo
FROM current_offers
GROUP BY product_key
