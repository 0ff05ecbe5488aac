SELECT year(date)::INT AS txn_year, count(*) AS tot_trxns, count(*) - count(bank) AS null_bank_trxns
FROM bank_txn
GROUP BY ALL
