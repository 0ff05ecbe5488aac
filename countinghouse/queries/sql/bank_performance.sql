SELECT bank, txn_month, txn_year, tot_account, tot_balance AS total_balance,
       (sign(cents) * ((2 * abs(cents) + tot_account) // (2 * tot_account)))::DECIMAL(36, 0) * 0.01
           AS average_balance,
       tpa
FROM (SELECT *, coalesce(tot_balance * 100, 0)::HUGEINT AS cents FROM $banking_kpi)
