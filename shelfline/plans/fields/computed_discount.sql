SELECT card_id, shop, promotion,
    CASE WHEN number IS NOT NULL THEN 'stated' WHEN cut IS NOT NULL THEN 'computed' ELSE 'none' END
        AS origin
FROM shop_cards
