-- The ledger rows that the landed files hold.
SELECT file_path,
       try_cast(try_cast(fields[1] AS DECIMAL(38, 0)) AS BIGINT) AS trans_id,
       try_cast(try_cast(fields[2] AS DECIMAL(38, 0)) AS BIGINT) AS account_id,
       try_cast(fields[3] AS DATE) AS date,
       fields[4] AS type,
       fields[5] AS operation,
       try_cast(try_cast(fields[6] AS DECIMAL(38, 0)) AS BIGINT) AS amount,
       try_cast(fields[7] AS DECIMAL(18, 2)) AS balance,
       fields[8] AS purpose,
       fields[9] AS bank,
       try_cast(try_cast(fields[10] AS DECIMAL(38, 0)) AS BIGINT) AS account
FROM $landed_lines
WHERE table_name = 'bank_txn' AND reason IS NULL
