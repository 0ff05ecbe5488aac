-- The accepted lines of the loan extract, as loan rows.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS raw,
           [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x
            IN raw] AS f,
           [CASE WHEN regexp_full_match(x, '-?\d+(\.\d+)?')
                 THEN try_cast(try_cast(x AS DECIMAL(38, 0)) AS BIGINT) END FOR x IN f] AS n
    FROM loan_extract
    WHERE line_no <> 1
)
SELECT file_path, line_no, n[1] AS loan_id, n[2] AS account_id,
       CASE WHEN regexp_full_match(f[3], '\d{6}')
           THEN try_strptime('19' || f[3], '%Y%m%d')::DATE END AS date,
       n[4] AS amount, n[5] AS duration, n[6] AS payments, f[7] AS status
FROM split
WHERE array_to_string(raw, ';') = line_text
  AND [x IS NULL FOR x IN f] = [loan_id IS NULL, account_id IS NULL, date IS NULL, amount IS NULL,
                                duration IS NULL, payments IS NULL, status IS NULL]
