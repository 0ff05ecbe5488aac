WITH ledger AS (
    SELECT DISTINCT * FROM $clean_transactions
), loans AS (
    SELECT DISTINCT loan_id, account_id, date, duration, payments,
           date_diff('month', date, (SELECT max(date) FROM ledger)) AS elapsed
    FROM bank_loan
    WHERE account_id IS NOT NULL AND payments IS NOT NULL AND duration > 0
), due AS (
    SELECT account_id, count(*) AS loan_count,
           sum(payments * least(greatest(elapsed, 0), duration))::BIGINT AS amount_due
    FROM loans
    WHERE elapsed IS NOT NULL
    GROUP BY account_id
), paid AS (
    SELECT account_id, sum(amount)::BIGINT AS paid
    FROM ledger
    WHERE type = 'Withdrawal' AND purpose = 'Loan payment'
    GROUP BY account_id
)
SELECT due.*, coalesce(paid, 0) AS amount_paid, greatest(amount_due - amount_paid, 0) AS arrears
FROM due LEFT JOIN paid USING (account_id)
