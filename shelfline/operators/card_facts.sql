-- Every raw card with the values that do not depend on its shop.
SELECT cards.* EXCLUDE (name, shown, struck), facts.* EXCLUDE (written),
    if(length(shown) BETWEEN 1 AND 18, try_cast(shown AS BIGINT), 0) AS price_after_promotion,
    if(length(struck) BETWEEN 1 AND 18 AND try_cast(struck AS BIGINT) > 0,
        try_cast(struck AS BIGINT), price_after_promotion) AS price,
    upper(concat_ws('_', nullif(replace(brand, ' ', ''), ''), nullif(capacity, ''), packing))
        AS product_key,
    try_cast(regexp_extract(capacity, '[0-9]+') AS BIGINT) AS capacity_number,
    if(capacity_number BETWEEN 1 AND 99999, capacity_number, NULL)
        * if(capacity LIKE '%cl', 10, 1) AS capacity_ml
FROM (
    SELECT *,
        regexp_replace(split_part(coalesce(price_text_a, price_text_b), 'đ', 1), '[^0-9]', '', 'g')
            AS shown,
        regexp_replace(split_part(old_price_text, 'đ', 1), '[^0-9]', '', 'g') AS struck
    FROM raw_cards
) AS cards
JOIN name_facts AS facts ON written = coalesce(cards.name, '')
