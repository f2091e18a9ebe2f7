SELECT run_id, code, count(*) AS cards, count(DISTINCT name) AS names,
    count(DISTINCT url) FILTER (url != '') AS urls,
    count(DISTINCT price_after_promotion) FILTER (price_after_promotion > 0) AS prices
FROM distinct_cards
GROUP BY ALL
HAVING names > 1 OR urls > 1 OR prices > 1
