WITH RECURSIVE visits AS (
    SELECT DISTINCT code, shop, url
    FROM closing_cards
    WHERE href != '' AND href NOT LIKE '#%' AND href NOT LIKE 'javascript:%'
),
links AS (
    SELECT DISTINCT a.code AS code_a, b.code AS code_b
    FROM visits AS a JOIN visits AS b USING (shop, url)
),
spans AS (
    SELECT code, min(crawl_date) AS first_date, max(crawl_date) AS last_date
    FROM daily_prices GROUP BY code
),
reach AS (
    SELECT code, code AS reached FROM spans
    UNION
    SELECT code, code_b FROM reach JOIN links ON reached = code_a
)
SELECT reach.code, first(reached ORDER BY first_date, reached) AS lineage_id,
    count(*) AS code_count,
    min(first_date) AS first_seen, max(last_date) AS last_seen
FROM reach
JOIN spans ON spans.code = reached
GROUP BY reach.code
