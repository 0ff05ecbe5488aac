WITH members AS (
    SELECT account_id, date_trunc('month', date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT DISTINCT * FROM bank_account)
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS active_share
FROM members JOIN $clean_transactions USING (account_id)
WHERE operation IS DISTINCT FROM 'Interest Credit' AND date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
