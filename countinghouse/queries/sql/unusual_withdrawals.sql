SELECT trans_id, account_id, date, amount,
       count(*) OVER history AS history_count, avg(amount) OVER history AS history_mean
FROM $clean_transactions
WHERE type = 'Withdrawal' AND amount > 0 AND account_id IS NOT NULL AND date IS NOT NULL
WINDOW history AS (
    PARTITION BY account_id ORDER BY date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_count >= 5 AND amount::HUGEINT * history_count > 5 * sum(amount) OVER history
