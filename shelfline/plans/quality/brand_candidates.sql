SELECT word, count(DISTINCT normalized_name) FILTER (brand = '') AS unbranded_names,
    count(DISTINCT normalized_name) FILTER (brand != '') AS branded_names,
    count(DISTINCT shop) FILTER (brand = '') AS shop_count,
    min(normalized_name) FILTER (brand = '') AS example
FROM (SELECT shop, brand, normalized_name, unnest(string_split(normalized_name, ' ')) AS word
    FROM accepted_cards)
WHERE regexp_full_match(word, '[a-z]{3,}')
GROUP BY word
HAVING shop_count >= 2 AND unbranded_names > branded_names
