WITH typed AS (
    SELECT run_id, list_transform(sources, lambda entry: lower(coalesce(entry, ''))) AS entries
    FROM crawl_runs
),
wanted AS (
    SELECT run_id,
        if(entries IS NULL OR len(entries) = 0 OR list_contains(entries, 'all'),
            (SELECT list(shop ORDER BY shop_rank) FROM shops), entries) AS entries
    FROM typed
)
SELECT *, shop IN (SELECT shop FROM shops) AS known
FROM (
    SELECT run_id, generate_subscripts(entries, 1)::INT AS request_no, unnest(entries) AS shop
    FROM wanted
)
