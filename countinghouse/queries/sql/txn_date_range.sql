SELECT 'loaded' AS phase, min(date) AS min_date, max(date) AS max_date FROM bank_txn
UNION ALL
SELECT 'cleaned', min(date), max(date) FROM $shift_txn_years
