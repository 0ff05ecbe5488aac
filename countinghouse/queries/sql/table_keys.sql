-- The key of every row of every base table.
SELECT 'bank_txn' AS table_name, trans_id AS key_value FROM bank_txn
UNION ALL SELECT 'bank_account', account_id FROM bank_account
UNION ALL SELECT 'bank_client', client_id FROM bank_client
UNION ALL SELECT 'bank_disposition', disp_id FROM bank_disposition
UNION ALL SELECT 'bank_card', card_id FROM bank_card
UNION ALL SELECT 'bank_order', order_id FROM bank_order
UNION ALL SELECT 'bank_loan', loan_id FROM bank_loan
UNION ALL SELECT 'bank_district', district_code FROM bank_district
