SELECT t.* REPLACE (coalesce(bank, default_bank) AS bank)
FROM $shift_txn_years t LEFT JOIN $default_banks d ON year(t.date) = d.year
