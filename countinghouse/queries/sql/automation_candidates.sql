WITH payments AS (
    SELECT DISTINCT *, date_trunc('month', date)::DATE AS month FROM $priced_entries
    WHERE type = 'Withdrawal' AND amount > 0
      AND date IS NOT NULL AND account_id IS NOT NULL AND account IS NOT NULL
), months AS (
    SELECT DISTINCT account_id, account, month,
           date_diff('month', DATE '2000-01-01', month)
               - dense_rank() OVER (PARTITION BY account_id, account ORDER BY month) AS streak
    FROM payments
), longest AS (
    SELECT account_id, account, count(*)::INT AS streak_months, min(month) AS streak_start
    FROM months
    GROUP BY account_id, account, streak
    QUALIFY row_number() OVER (
        PARTITION BY account_id, account ORDER BY count(*) DESC, min(month) DESC) = 1
)
SELECT account_id, account AS payee, streak_months, streak_start, count(*) AS payment_count,
       sum(amount)::BIGINT AS amount_total, sum(cost) AS total_cost, max(date) AS last_paid
FROM longest l JOIN payments USING (account_id, account)
WHERE streak_months >= 3 AND NOT EXISTS (
    SELECT 1 FROM bank_order o WHERE o.account_id = l.account_id AND o.account_to = l.account)
GROUP BY ALL
