SELECT card_id, packing_raw, packing FROM card_facts
