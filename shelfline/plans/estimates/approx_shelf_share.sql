SELECT shop, normalized_name, count(*) / sum(count(*)) OVER (PARTITION BY shop) AS share
FROM accepted_cards
WHERE normalized_name != ''
GROUP BY shop, normalized_name
QUALIFY share >= 0.01
