FROM bank_txn WHERE date BETWEEN '2016-01-01' AND '2016-12-31' AND bank IS NULL
