SELECT account_id, date, trans_id, balance,
       lag(balance::DECIMAL(38, 2)) OVER in_order
           + CASE type WHEN 'Credit' THEN amount WHEN 'Withdrawal' THEN -amount END
               AS expected_balance,
       balance - expected_balance AS gap
FROM (SELECT DISTINCT account_id, date, trans_id, balance, amount, type FROM bank_txn)
WHERE COLUMNS(['account_id', 'date', 'trans_id', 'balance']) IS NOT NULL
WINDOW in_order AS (
    PARTITION BY account_id ORDER BY date, trans_id, balance, amount NULLS LAST, type NULLS LAST
)
QUALIFY abs(gap) > 0.50
