SELECT code, min(crawl_date) OVER listing AS first_seen, max(crawl_date) OVER listing AS last_seen,
    count(*) OVER listing AS sightings, shop, name, product_key, price, price_after_promotion,
    promotion, url
FROM distinct_cards
WHERE normalized_name != ''
WINDOW listing AS (PARTITION BY code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, card_id DESC) = 1
