WITH totals AS (
    SELECT txn_year, txn_month, bank, account_type,
           count(DISTINCT account_id) AS tot_account,
           count(DISTINCT trans_id) AS tot_txns,
           count(*) FILTER (type = 'Credit') AS deposit_count,
           count(*) FILTER (type = 'Withdrawal') AS withdrawal_count,
           sum(m.balance) AS tot_balance
    FROM $month_end_balance m
    JOIN $clean_transactions USING (account_id)
    LEFT JOIN bank_account USING (account_id)
    GROUP BY ALL
)
-- (2n + d) // 2d rounds n / d in whole numbers, where halves are exact.
SELECT *,
       ((20000 * deposit_count + tot_txns) // nullif(2 * tot_txns, 0)) / 100 AS deposit_perc,
       ((20000 * withdrawal_count + tot_txns) // nullif(2 * tot_txns, 0)) / 100 AS withdrawal_perc,
       coalesce(tot_balance::DOUBLE, 0) / tot_account AS avg_balance,
       (2 * tot_txns + tot_account) // (2 * tot_account) AS tpa
FROM totals
