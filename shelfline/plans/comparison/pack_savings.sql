SELECT pack.product_key, shop, crawl_date, pack.best_price AS pack_price,
    single.best_price AS single_price,
    pack_price / pack.packing::INT AS item_price,
    100 * (single_price - item_price) / single_price AS saving_percent
FROM shop_offers AS pack
JOIN shop_offers AS single USING (shop, crawl_date, brand, capacity)
WHERE pack.packing != '1' AND single.packing = '1'
