WITH old_brands AS (
    SELECT card_id, arg_min(brand, rule_rank) AS old_brand
    FROM rule_matches
    WHERE added_on < DATE '2025-03-01'
    GROUP BY card_id
),
keyed AS (
    SELECT *, upper(concat_ws('_', nullif(replace(old_brand, ' ', ''), ''), nullif(capacity, ''),
        packing)) AS old_key
    FROM distinct_cards
    LEFT JOIN old_brands USING (card_id)
)
SELECT code_prefix || '_' || old_key || right(code, 9) AS old_code, code AS new_code, old_key,
    product_key AS new_key, count(*) AS cards, min(crawl_date) AS first_date,
    max(crawl_date) AS last_date
FROM keyed
WHERE old_key != product_key
GROUP BY ALL
