SELECT account_id, date_trunc('month', day)::DATE AS month_start,
       max_by(balance, day) AS closing_balance,
       max(balance_date) AS balance_date, sum(entries)::BIGINT AS txn_count
FROM $daily_balances
GROUP BY ALL
