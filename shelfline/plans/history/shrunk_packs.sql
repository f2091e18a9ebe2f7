WITH kept AS (
    SELECT shop, url, crawl_date, capacity_ml * packing::BIGINT AS volume, price_after_promotion
    FROM closing_cards
    WHERE volume IS NOT NULL AND href != '' AND href NOT LIKE '#%' AND href NOT LIKE 'javascript:%'
    QUALIFY card_id = max(card_id) OVER (PARTITION BY shop, url, crawl_date)
)
SELECT shop, url, crawl_date, lag(crawl_date) OVER page AS previous_date,
    lag(volume) OVER page AS old_ml,
    volume AS new_ml, lag(price_after_promotion) OVER page AS old_price,
    price_after_promotion AS new_price
FROM kept
WINDOW page AS (PARTITION BY shop, url ORDER BY crawl_date)
QUALIFY new_ml < old_ml AND new_price >= old_price
