SELECT card_id, capacity FROM card_facts
