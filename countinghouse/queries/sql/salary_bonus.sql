WITH years AS (
    SELECT account_id, year(t.date)::INT AS year_x, account_type,
           sum(balance) AS year_blnc, nullif(count(balance), 0) AS n
    FROM $clean_transactions t JOIN bank_account USING (account_id)
    GROUP BY ALL
), means AS (
    SELECT *, sign(year_blnc) * (((200 * abs(year_blnc))::HUGEINT + n) // (2 * n)) AS cents,
           cents::DECIMAL(36, 0) * 0.01 AS mean
    FROM years
)
SELECT account_id, year_x, mean::DECIMAL(18, 2) AS avg_balance, year_blnc, account_type,
       coalesce(year_blnc * (SELECT max(rate) FROM $bonus_rates
                             WHERE mean > above AND account_type = 'Salary account'),
                mean::DECIMAL(38, 4)) AS bonus_salaried_account
FROM means
