-- The product URL of each distinct link of a registered shop.
WITH links AS (
    SELECT DISTINCT shop, url_rule, site_root, coalesce(href, '') AS link,
        split_part(if(url_rule = 'category', category_url, site_root), '#', 1) AS base
    FROM raw_cards
    JOIN shops USING (shop)
),
parts AS (
    SELECT *, regexp_extract(base, '^[^/]*//[^/?]*') AS origin,
        split_part(substr(base, length(origin) + 1), '?', 1) AS base_path,
        regexp_extract(link, '^[^?#]*') AS link_path,
        if(link LIKE '/%', link_path, regexp_replace(base_path, '/[^/]*$', '') || '/' || link_path)
            AS merged,
        string_split(merged, '/') AS segments,
        list_reduce(segments, lambda kept, segment: CASE segment
            WHEN '.' THEN kept
            WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
            ELSE kept || '/' || segment
        END) || if(segments[-1] IN ('.', '..'), '/', '') AS target_path
    FROM links
)
SELECT shop, link,
    CASE
        WHEN url_rule = 'raw' THEN link
        WHEN link = '' THEN if(url_rule = 'root_always', site_root, '')
        WHEN url_rule = 'root_always' AND link LIKE 'http%' THEN link
        WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN link
        WHEN link LIKE '//%' THEN split_part(base, ':', 1) || ':' || link
        WHEN link LIKE '#%' THEN base || link
        WHEN link LIKE '?%' THEN origin || base_path || link
        ELSE origin || target_path || substr(link, length(link_path) + 1)
    END AS url
FROM parts
