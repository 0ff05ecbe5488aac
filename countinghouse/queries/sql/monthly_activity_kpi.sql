SELECT year(date)::INT AS txn_year, month(date)::INT AS txn_month, bank, account_type,
       count(DISTINCT account_id) AS active_accounts, count(*) AS txn_count,
       count(*) FILTER (type = 'Credit') AS deposit_count,
       coalesce(sum(amount) FILTER (type = 'Credit'), 0)::BIGINT AS deposit_amount,
       count(*) FILTER (type = 'Withdrawal') AS withdrawal_count,
       coalesce(sum(amount) FILTER (type = 'Withdrawal'), 0)::BIGINT AS withdrawal_amount
FROM $clean_transactions
LEFT JOIN (SELECT DISTINCT account_id, account_type FROM bank_account) USING (account_id)
GROUP BY ALL
