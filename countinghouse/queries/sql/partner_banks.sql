-- The bank most often given for each other-side account.
SELECT account, bank AS inferred_bank, count(*) AS votes,
       sum(count(*)) OVER (PARTITION BY account) AS evidence
FROM bank_txn
WHERE bank IS NOT NULL
GROUP BY account, bank
QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, bank) = 1
