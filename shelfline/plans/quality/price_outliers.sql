SELECT card_id, shop, product_key, price_after_promotion,
    quantile_disc(price_after_promotion, 0.5) OVER product AS median_price,
    count(*) OVER product AS peers,
    if(price_after_promotion > median_price, 'high', 'low') AS direction
FROM distinct_cards
WHERE brand != '' AND capacity != '' AND price_after_promotion > 0
WINDOW product AS (PARTITION BY product_key)
QUALIFY peers >= 5
    AND (price_after_promotion > 5 * median_price OR 5 * price_after_promotion < median_price)
