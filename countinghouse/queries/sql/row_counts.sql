SELECT t.table_name, count(k.table_name) AS row_count
FROM unnest(['bank_txn', 'bank_account', 'bank_client', 'bank_disposition', 'bank_card',
             'bank_order', 'bank_loan', 'bank_district']) t (table_name)
LEFT JOIN $table_keys k ON t.table_name = k.table_name
GROUP BY ALL
