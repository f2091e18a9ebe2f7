-- The texts that enrichment reads from each record that is a JSON object. Of a repeated key the
-- last counts.
WITH objects AS (
    SELECT record_id, list_reverse(json_keys(fields)) AS names,
        list_reverse(fields ->> '$.*') AS texts
    FROM (SELECT record_id, try_cast(payload AS JSON) AS fields FROM loose_records)
    WHERE json_type(fields) = 'OBJECT'
)
SELECT record_id,
    coalesce(texts[list_position(names, 'source')], '') AS source,
    coalesce(texts[list_position(names, 'name')], '') AS written,
    coalesce(texts[list_position(names, 'price')], '') AS struck_text,
    coalesce(texts[list_position(names, 'price_after_promotion')], '') AS shown_text,
    coalesce(texts[list_position(names, 'promotion')], '') AS promo_text
FROM objects
