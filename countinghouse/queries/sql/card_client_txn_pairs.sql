SELECT card_type, bank, count(DISTINCT (card_id, balance, amount)) AS card_user
FROM $card_matches SEMI JOIN bank_client USING (client_id)
GROUP BY ALL
