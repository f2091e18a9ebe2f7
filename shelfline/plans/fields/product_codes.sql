SELECT card_id, shop, product_key, code FROM shop_cards
