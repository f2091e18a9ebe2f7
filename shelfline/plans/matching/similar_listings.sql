WITH listings AS (
    SELECT DISTINCT ON (code) code, shop, packing, capacity_ml,
        list_distinct(list_filter(string_split(normalized_name, ' '), lambda word:
            NOT regexp_matches(word, '[0-9]')
            AND word NOT IN ('bia', 'thung', 'loc', 'hop', 'lon', 'chai', 'x'))) AS words
    FROM closing_cards
    ORDER BY code, crawl_date DESC
),
uses AS (
    SELECT code, shop, packing, capacity_ml, len(words) AS size, unnest(words) AS word FROM listings
)
SELECT a.code AS code_a, b.code AS code_b, a.shop AS shop_a, b.shop AS shop_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses AS a
JOIN uses AS b USING (packing, capacity_ml, word)
WHERE a.code < b.code AND a.shop != b.shop
GROUP BY a.code, b.code, a.shop, b.shop, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
