SELECT * REPLACE (
    CASE WHEN year(date) BETWEEN 2016 AND 2021 THEN (date + INTERVAL 1 YEAR)::DATE ELSE date END
        AS date
)
FROM bank_txn
