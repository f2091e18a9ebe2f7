WITH RECURSIVE links AS (
    SELECT code_a, code_b FROM similar_listings UNION ALL SELECT code_b, code_a
    FROM similar_listings
),
listings AS (SELECT code, arg_max(shop, crawl_date) AS shop FROM daily_prices GROUP BY code),
reach AS (
    SELECT code, code AS reached FROM listings
    UNION
    SELECT code, code_b FROM reach JOIN links ON reached = code_a
)
SELECT reach.code, min(reached) AS cluster_id, count(*) AS cluster_size,
    count(DISTINCT shop) AS shop_count
FROM reach
JOIN listings ON listings.code = reached
GROUP BY reach.code
