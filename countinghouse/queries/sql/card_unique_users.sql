SELECT card_type, bank, count(DISTINCT client_id) AS card_user
FROM $card_matches SEMI JOIN bank_client USING (client_id)
GROUP BY ALL
