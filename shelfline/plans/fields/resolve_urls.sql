SELECT card_id, shop, url FROM shop_cards
