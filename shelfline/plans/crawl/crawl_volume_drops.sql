SELECT run_id, shop, category_id, cards, median(cards) OVER recent AS usual_cards
FROM (
    SELECT run_id, shop, count(DISTINCT card_id) FILTER (error IS NULL) AS cards
    FROM raw_cards GROUP BY ALL
)
JOIN crawl_runs USING (run_id)
WINDOW recent AS (
    PARTITION BY category_id, shop ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING
        AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 3 AND cards < usual_cards / 2
