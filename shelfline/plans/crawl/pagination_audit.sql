WITH seen AS (
    SELECT run_id, shop, page_no, list(DISTINCT href ORDER BY href) FILTER (href != '') AS links
    FROM raw_cards
    WHERE page_no >= 1
    GROUP BY ALL
)
SELECT page.run_id, page.shop, count(*) AS pages_seen, max(page.page_no) AS last_page,
    last_page - pages_seen AS missing_pages,
    count(*) FILTER (page.links = earlier.links) AS repeated_pages
FROM seen AS page
LEFT JOIN seen AS earlier
    ON earlier.run_id = page.run_id AND earlier.shop = page.shop
        AND earlier.page_no = page.page_no - 1
GROUP BY page.run_id, page.shop
