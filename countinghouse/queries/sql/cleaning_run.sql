WITH cleaned AS (
    SELECT year(date)::INT AS txn_year, bank, count(*) AS row_count,
           min(date) AS min_date, max(date) AS max_date
    FROM $clean_transactions
    GROUP BY ALL
), loaded AS (
    SELECT moves, year(date) + moves::INT AS txn_year, bank IS NULL AS lacked_bank,
           coalesce(bank, default_bank) AS cleaned_bank
    FROM (SELECT *, year(date) BETWEEN 2016 AND 2021 AS moves FROM bank_txn)
    LEFT JOIN $default_banks d ON d.year = year(date) + moves::INT
)
SELECT c.txn_year, c.bank, row_count,
       count(*) FILTER (moves) AS shifted_count,
       count(*) FILTER (lacked_bank AND c.bank IS NOT NULL) AS filled_count,
       min_date, max_date,
       (SELECT year(max(date))::INT FROM bank_txn) AS age_year
FROM cleaned c
JOIN loaded l ON c.txn_year IS NOT DISTINCT FROM l.txn_year
    AND c.bank IS NOT DISTINCT FROM cleaned_bank
GROUP BY c.txn_year, c.bank, row_count, min_date, max_date
