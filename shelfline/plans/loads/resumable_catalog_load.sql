SELECT card_id, run_id, category_id,
    source, code, name, brand, normalized_name, unit, packing, size, capacity,
    price, price_after_promotion, promotion, url, note, crawl_date, product_key
FROM distinct_cards
JOIN crawl_runs USING (run_id)
QUALIFY rank() OVER (PARTITION BY category_id, shop, crawl_date ORDER BY started_at DESC,
    run_id DESC) = 1
