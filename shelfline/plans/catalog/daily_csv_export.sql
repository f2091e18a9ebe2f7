SELECT unnest(['all', shop]) || '_beer_prices_' || strftime(crawl_date, '%Y%m%d') AS export_name,
    source, code, name, brand, normalized_name, unit, packing, size, capacity,
    price, price_after_promotion, promotion, url, note, crawl_date, product_key
FROM accepted_cards
