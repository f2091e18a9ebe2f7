SELECT shop, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS cards,
    count(error) AS failed,
    count(*) FILTER (error IS NULL AND price_after_promotion = 0) AS no_price
FROM (SELECT DISTINCT ON (card_id) * FROM card_facts)
WHERE landed_at <= fetched_at + INTERVAL 24 HOUR
GROUP BY ALL
