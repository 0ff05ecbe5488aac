SELECT *, trans_id IS NOT NULL AND count(*) OVER (PARTITION BY trans_id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM bank_txn GROUP BY ALL)
