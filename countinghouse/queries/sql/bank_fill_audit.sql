SELECT year(date)::INT AS txn_year, default_bank, count(*) AS missing,
       count(inferred_bank) AS recoverable,
       count(*) FILTER (inferred_bank <> default_bank) AS contradicted
FROM $shift_txn_years
LEFT JOIN $partner_banks USING (account)
LEFT JOIN $default_banks d ON d.year = year(date)
WHERE bank IS NULL
GROUP BY ALL
