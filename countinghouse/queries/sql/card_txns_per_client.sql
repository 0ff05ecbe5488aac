SELECT card_type, bank,
       count(DISTINCT client_id) AS unique_clients,
       count(DISTINCT trans_id) AS transaction_count,
       ((200 * count(*) + unique_clients) // (2 * unique_clients)) / 100
           AS avg_transactions_per_client
FROM $card_matches JOIN bank_client USING (client_id)
GROUP BY card_type, bank
