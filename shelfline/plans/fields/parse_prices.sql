SELECT card_id, price, price_after_promotion FROM card_facts
