WITH labels AS (
    SELECT DISTINCT ON (shop_label) * FROM shops ORDER BY shop_label, shop
),
priced AS (
    SELECT *,
        list_transform([struck_text, shown_text], lambda text: coalesce(try_cast(regexp_extract(
            regexp_replace(split_part(text, 'đ', 1), '[^0-9]', '', 'g'), '^[0-9]{1,18}$'
        ) AS BIGINT), 0)) AS amounts,
        regexp_extract_all(promo_text, '([0-9]+([.,][0-9]+)?)[\pZ\t-\r\x85]*%', 1)[-1] AS number
    FROM record_fields
),
keyed AS (
    SELECT *,
        amounts[2] AS shown,
        if(amounts[1] > 0, amounts[1], shown) AS price,
        if(computes_discount AND price > shown AND shown > 0,
            10000::HUGEINT * (price - shown), NULL) AS cut,
        cut // price + (2 * (cut % price) + cut // price % 2 > price)::INT AS hundredths,
        upper(concat_ws('_', nullif(replace(brand, ' ', ''), ''), nullif(capacity, ''), packing))
            AS product_key
    FROM priced
    JOIN name_facts USING (written)
    LEFT JOIN labels ON shop_label = source
)
SELECT record_id, source, written AS name,
    coalesce(code_prefix || '_' || product_key || '_' || left(sha1(normalized_name), 8), '')
        AS code,
    brand, normalized_name, name_unit AS unit, packing, capacity, price,
    shown AS price_after_promotion,
    coalesce(
        regexp_extract(number, '^0*([0-9]+)', 1)
            || rtrim('.' || regexp_extract(number, '[.,](.*)', 1), '.0') || '%',
        (hundredths // 100) || rtrim('.' || lpad((hundredths % 100)::VARCHAR, 2, '0'), '.0') || '%',
        ''
    ) AS promotion,
    product_key
FROM keyed
