WITH ledger AS (
    SELECT DISTINCT * FROM $clean_transactions
), loans AS (
    SELECT DISTINCT loan_id, account_id, date, duration, payments,
           date_trunc('month', date)::DATE AS vintage_month,
           date_diff('month', date, (SELECT max(date) FROM ledger)) AS elapsed
    FROM bank_loan
    WHERE account_id IS NOT NULL AND payments > 0 AND duration > 0
), observed AS (
    SELECT *, last_day(vintage_month + to_months(months_since)) AS month_end,
           payments * least(months_since, duration) AS due
    FROM (SELECT *, unnest(range(elapsed + 1))::INT AS months_since FROM loans WHERE elapsed >= 0)
), paid AS (
    SELECT account_id, month_end, sum(amount) AS paid
    FROM (SELECT DISTINCT account_id, month_end FROM observed) JOIN ledger USING (account_id)
    WHERE type = 'Withdrawal' AND purpose = 'Loan payment' AND date <= month_end
    GROUP BY ALL
), uncovered AS (
    SELECT *, least(due, greatest(0, sum(due) OVER oldest_first - greatest(paid, 0))) AS owed
    FROM observed LEFT JOIN paid USING (account_id, month_end)
    WINDOW oldest_first AS (
        PARTITION BY account_id, month_end ORDER BY date, loan_id NULLS LAST, duration, payments)
)
SELECT vintage_month, months_since, count(*) AS loan_count, sum(due)::BIGINT AS amount_due,
       sum(owed)::BIGINT AS arrears, count(*) FILTER (owed > 0) AS loans_in_arrears,
       sum(owed) / nullif(sum(due), 0) AS arrears_rate
FROM uncovered
GROUP BY ALL
