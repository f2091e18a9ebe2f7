WITH listings AS (
    SELECT *
    FROM (SELECT DISTINCT ON (code) * FROM closing_cards ORDER BY code, crawl_date DESC)
    WHERE brand != '' AND capacity != '' AND price_after_promotion < 10000000
),
singles AS (
    SELECT shop, brand, capacity, min(price_after_promotion) AS single_price
    FROM listings
    WHERE packing_raw IN ('', '1')
    GROUP BY ALL
)
SELECT packing_raw, count(*) AS listings, count(DISTINCT shop) AS shop_count,
    count(single_price) AS compared,
    count(*) FILTER (price_after_promotion > 1.5 * single_price) AS priced_as_packs,
    min(normalized_name) AS example
FROM listings
LEFT JOIN singles USING (shop, brand, capacity)
WHERE packing_raw != '' AND packing_raw != packing
GROUP BY packing_raw
