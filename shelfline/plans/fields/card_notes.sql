SELECT card_id, shop, note FROM shop_cards
