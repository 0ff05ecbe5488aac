SELECT bank, year(l.date)::INT AS loan_year, month(l.date)::INT AS loan_month, account_type,
       status AS loan_status, sum(l.amount)::BIGINT AS loan_aggregate
FROM bank_loan l JOIN bank_account USING (account_id) JOIN $clean_transactions USING (account_id)
GROUP BY ALL
