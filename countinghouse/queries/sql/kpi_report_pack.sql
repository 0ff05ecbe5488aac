WITH reports AS (
    SELECT 'bank_performance' AS report, bank, txn_year, txn_month, total_balance::DOUBLE AS figure,
           row_number() OVER (ORDER BY txn_year, txn_month, bank, total_balance) AS position
    FROM $bank_performance
    UNION ALL BY NAME
    SELECT 'mom_txn_growth' AS report, bank, txn_year, txn_month, mom_growth_pct::DOUBLE AS figure,
           row_number() OVER (ORDER BY bank, txn_year, txn_month, mom_growth_pct) AS position
    FROM $mom_txn_growth
    UNION ALL BY NAME
    SELECT 'yoy_txn_growth' AS report, bank, txn_year, yoy_growth_pct::DOUBLE AS figure,
           row_number() OVER (ORDER BY bank, txn_year) AS position
    FROM $yoy_txn_growth
    UNION ALL BY NAME
    SELECT 'yoy_balance_growth' AS report, bank, txn_year,
           yoy_avg_balance_growth_pct::DOUBLE AS figure,
           row_number() OVER (ORDER BY bank, txn_year) AS position
    FROM $yoy_balance_growth
    UNION ALL BY NAME
    SELECT 'month_end_balance' AS report, account_id, txn_year, txn_month, balance::DOUBLE AS figure,
           row_number() OVER (ORDER BY account_id, txn_year, txn_month, balance) AS position
    FROM $month_end_balance
    UNION ALL BY NAME
    SELECT 'salary_bonus' AS report, account_id, year_x AS txn_year,
           bonus_salaried_account::DOUBLE AS figure,
           row_number() OVER (
               ORDER BY avg_balance DESC NULLS FIRST, account_id, year_x, bonus_salaried_account
           ) AS position
    FROM $salary_bonus
)
SELECT report, position, bank, account_id, txn_year, txn_month, figure FROM reports
