WITH sized AS (
    SELECT *, try_cast(regexp_extract(capacity, '[0-9]+') AS BIGINT) AS number FROM shop_offers
),
priced AS (
    SELECT *, number * if(capacity LIKE '%cl', 10, 1) * packing::BIGINT AS volume_ml,
        1000 * best_price::DOUBLE / volume_ml AS litre_price
    FROM sized
    WHERE number BETWEEN 1 AND 99999
)
SELECT brand, crawl_date,
    row_number() OVER (PARTITION BY brand, crawl_date ORDER BY litre_price, product_key, shop)::INT
        AS place,
    product_key, shop, best_price, volume_ml, litre_price
FROM priced
QUALIFY place <= 3
