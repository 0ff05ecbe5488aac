WITH rated AS (
    SELECT balance_year, year_blnc,
           (SELECT max(rate) FROM $bonus_rates WHERE avg_balance > above) AS by_entries,
           (SELECT max(rate) FROM $bonus_rates WHERE avg_daily_balance > above) AS by_days
    FROM $salary_bonus b
    JOIN $average_daily_balance d ON b.account_id = d.account_id AND year_x = balance_year
    WHERE account_type = 'Salary account' AND year_blnc IS NOT NULL
)
SELECT balance_year,
       coalesce(by_entries, 0.00) AS rate,
       coalesce(by_days, 0.00) AS time_weighted_rate,
       count(*) AS account_count,
       sum(year_blnc) * rate AS bonus_total,
       sum(year_blnc) * time_weighted_rate AS time_weighted_total
FROM rated
GROUP BY balance_year, by_entries, by_days
