SELECT card_type, bank, count(trans_id) AS transaction_count FROM $card_matches GROUP BY ALL
