SELECT shop, crawl_date, count(*) AS cards, count(*) FILTER (name = '') AS no_name,
    count(*) FILTER (brand = '') AS no_brand, count(*) FILTER (capacity = '') AS no_capacity,
    count(*) FILTER (unit = '') AS no_unit, count(*) FILTER (price_after_promotion = 0) AS no_price,
    count(*) FILTER (packing_raw != '' AND packing_raw != packing) AS packing_forced
FROM distinct_cards
GROUP BY ALL
