WITH days AS (
    SELECT *, max(day) OVER () AS ledger_end FROM $daily_balances
), overdrawn AS (
    SELECT *, day - (row_number() OVER (PARTITION BY account_id ORDER BY day))::INT AS run
    FROM days
    WHERE balance < 0
)
SELECT account_id, min(day) AS start_date, nullif(max(day), ledger_end) + 1 AS cleared_date,
       count(*) AS days_overdrawn, min(balance) AS lowest_balance
FROM overdrawn
GROUP BY account_id, run, ledger_end
