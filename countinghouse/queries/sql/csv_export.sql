SELECT * REPLACE (
    CASE WHEN type NOT IN ('', 'NULL', 'null') THEN type END AS type,
    CASE WHEN operation NOT IN ('', 'NULL', 'null') THEN operation END AS operation,
    CASE WHEN purpose NOT IN ('', 'NULL', 'null') THEN purpose END AS purpose,
    CASE WHEN bank NOT IN ('', 'NULL', 'null') THEN bank END AS bank
)
FROM bank_txn
