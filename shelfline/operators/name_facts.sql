-- What each distinct name of a card or record says, with null counted as the empty name.
WITH names AS (
    SELECT written, regexp_replace(written, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
        lower(name) AS lowered
    FROM (SELECT written FROM record_fields UNION SELECT coalesce(name, '') FROM raw_cards)
),
winners AS (
    SELECT written, min(rule_rank) AS rule_rank, arg_min(brand, rule_rank) AS brand
    FROM names
    JOIN brand_rules
        ON if(at_start, starts_with(lowered, lower(phrase)), contains(lowered, lower(phrase)))
    GROUP BY written
)
SELECT written, name, lowered, rule_rank, coalesce(brand, '') AS brand,
    trim(regexp_replace(strip_accents(lowered), '[^a-z0-9]+', ' ', 'g')) AS normalized_name,
    coalesce(
        nullif(regexp_extract(lowered, '([0-9]+)[\pZ\t-\r\x85]*ml', 1), '') || 'ml',
        nullif(regexp_extract(lowered, '([0-9]+)[\pZ\t-\r\x85]*cl', 1), '') || 'cl',
        ''
    ) AS capacity,
    coalesce(
        nullif(regexp_extract(lowered, '([0-9]+)[\pZ\t-\r\x85]*(lon|chai)', 1), ''),
        nullif(regexp_extract(lowered, '(thùng|lốc|hop|hộp)[\pZ\t-\r\x85]*([0-9]+)', 2), ''),
        regexp_extract(regexp_replace(lowered, '[0-9]+[\pZ\t-\r\x85]*(ml|cl)', ' ', 'g'), '[0-9]+')
    ) AS packing_raw,
    if(packing_raw IN ('1', '4', '6', '12', '20', '24'), packing_raw, '1') AS packing,
    CASE
        WHEN contains(lowered, 'thùng') THEN 'Thùng'
        WHEN contains(lowered, 'lon') THEN 'Lon'
        WHEN contains(lowered, 'chai') THEN 'Chai'
        ELSE ''
    END AS name_unit
FROM names
LEFT JOIN winners USING (written)
