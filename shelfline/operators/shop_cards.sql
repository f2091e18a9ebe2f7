-- Every raw card of a registered shop with all catalogue values.
WITH texts AS (
    SELECT *,
        coalesce(array_to_string(list_transform(promo_fields, lambda field:
            if(field = 'saving_text', saving_prefix, '') || nullif(regexp_replace(
                MAP {'badge_text': badge_text, 'saving_text': saving_text,
                    'note_text': note_text}[field],
                '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')), ' '), '') AS promo_text,
        regexp_extract_all(promo_text, '([0-9]+([.,][0-9]+)?)[\pZ\t-\r\x85]*%', 1)[-1] AS number,
        regexp_replace(coalesce(note_text, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            AS bare_note,
        regexp_replace(regexp_replace(unit_label, '^[^:]*:', ''),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS labelled_unit,
        if(computes_discount AND price > price_after_promotion AND price_after_promotion > 0,
            10000::HUGEINT * (price - price_after_promotion), NULL) AS cut,
        cut // price + (2 * (cut % price) + cut // price % 2 > price)::INT AS hundredths
    FROM card_facts
    JOIN shops USING (shop)
)
SELECT texts.*, url, shop_label AS source, '' AS size,
    code_prefix || '_' || product_key || '_' || left(sha1(normalized_name), 8) AS code,
    CASE
        WHEN unit_from_label AND labelled_unit != '' THEN labelled_unit
        WHEN name_unit = '' AND unit_by_price AND price BETWEEN 1 AND 39999 THEN 'Lon'
        ELSE name_unit
    END AS unit,
    if(note_rule = 'keep'
        OR (note_rule = 'unless_sku' AND NOT regexp_full_match(bare_note, '[A-Za-z0-9]+')),
        bare_note, '') AS note,
    coalesce(regexp_extract(number, '^0*([0-9]+)', 1)
        || rtrim('.' || regexp_extract(number, '[.,](.*)', 1), '.0') || '%', '') AS stated,
    coalesce(nullif(stated, ''),
        (hundredths // 100) || rtrim('.' || lpad((hundredths % 100)::VARCHAR, 2, '0'), '.0') || '%',
        '') AS promotion
FROM texts
JOIN link_targets AS targets ON targets.shop = texts.shop AND link = coalesce(href, '')
