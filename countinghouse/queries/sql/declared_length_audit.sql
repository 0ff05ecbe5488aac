WITH declared (table_name, column_name, declared_length) AS (
    VALUES ('bank_district', 'district_name', 100), ('bank_district', 'region', 100),
           ('bank_account', 'frequency', 40), ('bank_account', 'account_type', 40),
           ('bank_account', 'card_assigned', 20), ('bank_order', 'bank_to', 45),
           ('bank_loan', 'status', 35), ('bank_txn', 'type', 30), ('bank_txn', 'operation', 40),
           ('bank_txn', 'purpose', 40), ('bank_txn', 'bank', 45), ('bank_client', 'sex', 10),
           ('bank_disposition', 'type', 15), ('bank_card', 'type', 10)
), texts AS (
    UNPIVOT (
        SELECT 'bank_district' AS table_name, district_name, region FROM bank_district
        UNION ALL BY NAME SELECT 'bank_account' AS table_name, frequency, account_type,
        card_assigned FROM bank_account
        UNION ALL BY NAME SELECT 'bank_order' AS table_name, bank_to FROM bank_order
        UNION ALL BY NAME SELECT 'bank_loan' AS table_name, status FROM bank_loan
        UNION ALL BY NAME SELECT 'bank_txn' AS table_name, type, operation, purpose, bank
        FROM bank_txn
        UNION ALL BY NAME SELECT 'bank_client' AS table_name, sex FROM bank_client
        UNION ALL BY NAME SELECT 'bank_disposition' AS table_name, type FROM bank_disposition
        UNION ALL BY NAME SELECT 'bank_card' AS table_name, type FROM bank_card
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE text
)
SELECT table_name, column_name, declared_length, max(length(text))::INT AS max_length,
       count(*) FILTER (length(text) > declared_length) AS too_long_count
FROM declared LEFT JOIN texts USING (table_name, column_name)
GROUP BY table_name, column_name, declared_length
