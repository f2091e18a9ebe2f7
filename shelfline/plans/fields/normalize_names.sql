SELECT card_id, normalized_name FROM card_facts
