WITH published AS (
    SELECT *
    FROM accepted_cards
    WHERE normalized_name != '' AND price_after_promotion > 0
        AND (make_timestamp(epoch_us(landed_at)) + INTERVAL 7 HOUR)::DATE <= crawl_date
    QUALIFY row_number()
        OVER (PARTITION BY code, crawl_date ORDER BY fetched_at DESC, card_id DESC) = 1
)
SELECT code, crawl_date, closing.shop,
    CASE
        WHEN published.card_id IS NULL THEN 'added'
        WHEN published.price = closing.price
            AND published.price_after_promotion = closing.price_after_promotion THEN 'confirmed'
        ELSE 'repriced'
    END AS change,
    published.card_id AS old_card_id,
    published.price AS old_price,
    published.price_after_promotion AS old_price_after_promotion,
    closing.card_id, closing.price, closing.price_after_promotion
FROM closing_cards AS closing
LEFT JOIN published USING (code, crawl_date)
WHERE published.card_id IS NULL OR published.card_id != closing.card_id
