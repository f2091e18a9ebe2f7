SELECT card_id, brand, rule_rank FROM card_facts
