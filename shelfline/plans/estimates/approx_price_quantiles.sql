SELECT brand, packing, count(*) AS cards, quantile_disc(price_after_promotion, 0.1) AS p10,
    quantile_disc(price_after_promotion, 0.5) AS p50,
    quantile_disc(price_after_promotion, 0.9) AS p90
FROM accepted_cards
WHERE price_after_promotion > 0
GROUP BY ALL
