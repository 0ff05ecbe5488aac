SELECT account_type,
       count(*) AS trxn_count_by_account,
       sum(balance) AS total_balance_by_acc,
       sum(amount)::BIGINT AS trxn_volume_vy_acc
FROM bank_txn JOIN bank_account USING (account_id)
GROUP BY account_type
