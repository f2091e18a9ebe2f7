SELECT * FROM shop_cards WHERE error IS NULL
