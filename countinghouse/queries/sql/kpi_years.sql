-- Yearly sums of the banking KPI per bank, beside those of the bank's nearest earlier year.
SELECT txn_year, bank,
       {txns: sum(tot_txns), cents: (sum(tot_balance) * 100)::HUGEINT, balances: count(tot_balance)}
           AS this,
       lag(this) OVER (PARTITION BY bank ORDER BY txn_year) AS earlier
FROM $banking_kpi
GROUP BY txn_year, bank
