WITH main_purposes AS (
    SELECT account_id, purpose AS main_purpose
    FROM bank_txn
    WHERE type = 'Withdrawal' AND amount IS NOT NULL AND trim(purpose, ' ') <> ''
        AND purpose <> 'Loan payment'
    GROUP BY account_id, purpose
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sum(amount) DESC, purpose) = 1
)
SELECT main_purpose, status AS loan_status, count(*) AS loan_count,
       coalesce(sum(amount), 0)::BIGINT AS loan_amount
FROM (SELECT DISTINCT * FROM bank_loan) LEFT JOIN main_purposes USING (account_id)
GROUP BY ALL
