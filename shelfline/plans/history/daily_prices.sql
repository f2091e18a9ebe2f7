SELECT code, crawl_date, card_id, shop, normalized_name, brand, capacity, packing, product_key,
    price, price_after_promotion, url
FROM closing_cards
