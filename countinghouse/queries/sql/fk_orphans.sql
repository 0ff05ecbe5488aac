WITH refs (child_table, fk_column, child_id, fk_value, parent) AS (
    SELECT 'bank_account', 'district_id', account_id, district_id, 'bank_district' FROM bank_account
    UNION ALL SELECT 'bank_client', 'district_id', client_id, district_id, 'bank_district'
    FROM bank_client
    UNION ALL SELECT 'bank_txn', 'account_id', trans_id, account_id, 'bank_account' FROM bank_txn
    UNION ALL SELECT 'bank_order', 'account_id', order_id, account_id, 'bank_account'
    FROM bank_order
    UNION ALL SELECT 'bank_loan', 'account_id', loan_id, account_id, 'bank_account' FROM bank_loan
    UNION ALL SELECT 'bank_disposition', 'account_id', disp_id, account_id, 'bank_account'
    FROM bank_disposition
    UNION ALL SELECT 'bank_disposition', 'client_id', disp_id, client_id, 'bank_client'
    FROM bank_disposition
    UNION ALL SELECT 'bank_card', 'disp_id', card_id, disp_id, 'bank_disposition' FROM bank_card
)
SELECT child_table, fk_column, child_id, fk_value
FROM refs ANTI JOIN $table_keys k ON parent = k.table_name AND fk_value = k.key_value
WHERE fk_value IS NOT NULL
