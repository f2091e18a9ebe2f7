-- The last card with a name and a price of each code and day.
SELECT *
FROM accepted_cards
WHERE normalized_name != '' AND price_after_promotion > 0
QUALIFY row_number() OVER (PARTITION BY code, crawl_date ORDER BY fetched_at DESC, card_id DESC) = 1
