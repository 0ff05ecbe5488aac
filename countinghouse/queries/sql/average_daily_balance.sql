WITH years AS (
    SELECT account_id, year(day)::INT AS balance_year, count(*) AS days, min(balance) AS lowest,
           (100 * sum(balance))::HUGEINT AS cents,
           sign(cents) * ((2 * abs(cents) + days) // (2 * days)) AS mean_cents
    FROM $daily_balances
    GROUP BY account_id, balance_year
)
SELECT account_id, balance_year, days AS day_count,
       (mean_cents::DECIMAL(36, 0) * 0.01)::DECIMAL(18, 2) AS avg_daily_balance,
       lowest AS min_daily_balance
FROM years
