WITH badges AS (
    SELECT *, rtrim(stated, '%') AS figure,
        try_cast(replace(figure, '.', '') AS HUGEINT) AS numerator,
        try_cast('1' || repeat('0', length(split_part(figure, '.', 2))) AS HUGEINT) AS denominator
    FROM distinct_cards
    WHERE stated != '' AND price_after_promotion > 0
)
SELECT card_id, shop, price, price_after_promotion, figure::DOUBLE AS stated_percent,
    100 * (price - price_after_promotion)::DOUBLE / price AS actual_percent
FROM badges
WHERE abs(numerator * price - 100 * denominator * (price - price_after_promotion))
    > denominator * price
