-- Each distinct card with every brand rule that its name matches.
SELECT card_id, cards.rule_rank AS winner, rules.*
FROM (SELECT DISTINCT card_id, lowered, rule_rank FROM card_facts) AS cards
JOIN brand_rules AS rules
    ON if(at_start, starts_with(lowered, lower(phrase)), contains(lowered, lower(phrase)))
