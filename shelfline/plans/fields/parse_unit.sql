SELECT card_id, shop, name_unit, unit FROM shop_cards
