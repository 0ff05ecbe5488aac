SELECT *, (SELECT year(max(date)) FROM bank_txn) - year(birth_date) AS age
FROM bank_client
