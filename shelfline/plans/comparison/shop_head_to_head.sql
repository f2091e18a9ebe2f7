SELECT date_trunc('week', crawl_date)::DATE AS week_start, shop_a, shop_b, count(*) AS compared,
    count(*) FILTER (gap < 0) AS a_cheaper, count(*) FILTER (gap > 0) AS b_cheaper,
    count(*) FILTER (gap = 0) AS ties, median(price_a / price_b) AS median_ratio
FROM price_gaps
GROUP BY ALL
