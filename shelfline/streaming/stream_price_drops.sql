SELECT card_id, code, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    lag(price_after_promotion) OVER (PARTITION BY code ORDER BY fetched_at, card_id) AS old_price,
    price_after_promotion AS new_price
FROM distinct_cards
WHERE normalized_name != '' AND price_after_promotion > 0
    AND landed_at <= fetched_at + INTERVAL 24 HOUR
QUALIFY 10::HUGEINT * new_price <= 9::HUGEINT * old_price
