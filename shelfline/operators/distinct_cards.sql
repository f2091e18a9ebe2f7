SELECT DISTINCT ON (card_id) * FROM accepted_cards
