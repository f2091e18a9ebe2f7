SELECT card_id, shop, promo_text, stated FROM shop_cards
