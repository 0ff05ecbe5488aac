SELECT 'demographic_kpi' AS table_name, count(*) AS row_count,
       sum(average_age::DECIMAL(38, 4)) AS control_total FROM $demographic_kpi
UNION ALL SELECT 'month_end_balance', count(*), sum(balance::DECIMAL(38, 4)) FROM $month_end_balance
UNION ALL SELECT 'banking_kpi', count(*), sum(tot_balance::DECIMAL(38, 4)) FROM $banking_kpi
UNION ALL SELECT 'account_usage', count(*), sum(trxn_volume_vy_acc::DECIMAL(38, 4))
FROM $account_usage
UNION ALL SELECT 'salary_bonus', count(*), sum(bonus_salaried_account) FROM $salary_bonus
UNION ALL SELECT 'card_txns_per_client', count(*), sum(transaction_count::DECIMAL(38, 4))
FROM $card_txns_per_client
UNION ALL SELECT 'processing_cost', count(*), sum(processing_cost::DECIMAL(38, 4))
FROM $processing_cost
UNION ALL SELECT 'loan_portfolio', count(*), sum(loan_aggregate::DECIMAL(38, 4))
FROM $loan_portfolio
