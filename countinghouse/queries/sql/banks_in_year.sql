SELECT bank FROM $clean_transactions WHERE date BETWEEN '2022-01-01' AND '2022-12-31' GROUP BY bank
