SELECT account_id, year(date)::INT AS txn_year, month(date)::INT AS txn_month,
       date AS latest_txn_date, balance
FROM $clean_transactions
WHERE account_id IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY account_id, last_day(date)) AND type = 'Credit'
