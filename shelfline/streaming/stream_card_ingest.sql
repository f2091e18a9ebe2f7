SELECT card_id, source, code, name, brand, normalized_name, unit, packing, size, capacity,
    price, price_after_promotion, promotion, url, note, crawl_date, product_key,
    landed_at > fetched_at + INTERVAL 1 HOUR AS late
FROM distinct_cards
