SELECT order_id, count(t.account_id) AS payment_count, min(date) AS first_paid,
       max(date) AS last_paid,
       date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date_trunc('month', date))
           AS missed_months
FROM (SELECT DISTINCT * FROM bank_order) o
LEFT JOIN (SELECT DISTINCT * FROM $clean_transactions WHERE type = 'Withdrawal') t
    ON t.account_id = o.account_id AND t.account = o.account_to AND t.amount = round(o.amount)
GROUP BY order_id
