WITH rivals AS (
    SELECT rule_rank, winner AS beaten_by
    FROM rule_matches
    WHERE winner != rule_rank
    GROUP BY rule_rank, winner
    QUALIFY row_number() OVER (PARTITION BY rule_rank ORDER BY count(*) DESC, winner) = 1
)
SELECT rule_rank, rules.phrase, rules.brand, count(card_id) AS matches,
    count(*) FILTER (winner = rule_rank) AS wins, beaten_by
FROM brand_rules AS rules
LEFT JOIN rule_matches USING (rule_rank)
LEFT JOIN rivals USING (rule_rank)
GROUP BY ALL
