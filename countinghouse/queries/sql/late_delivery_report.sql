WITH delivered AS MATERIALIZED (
    SELECT file_path, landed_at,
           (date + to_years((year(date) BETWEEN 2016 AND 2021)::INT))::DATE AS day,
           struct_pack(trans_id, account_id, date, type, operation, amount, balance, purpose, bank,
                       account) AS entry
    FROM $landed_entries
    JOIN (SELECT file_path, max(arrived_at) AS landed_at FROM stage_line GROUP BY ALL)
        USING (file_path)
), files AS (
    SELECT file_path,
           greatest((SELECT max(date) FROM $shift_txn_years),
                    (SELECT max(day) FROM delivered d WHERE d.landed_at < f.landed_at))
                        AS known_through
    FROM (SELECT DISTINCT file_path, landed_at FROM delivered) f
), marked AS (
    SELECT file_path, day, landed_at > min(landed_at) OVER (PARTITION BY entry) AS resent
    FROM (FROM delivered
          UNION ALL BY NAME
          SELECT struct_pack(*COLUMNS(*)) AS entry, '-infinity'::TIMESTAMP AS landed_at
          FROM bank_txn)
)
SELECT file_path, count(*) AS row_count, known_through,
       count(*) FILTER (known_through - day > 7) AS late_count,
       count(*) FILTER (resent) AS resent_count
FROM marked JOIN files USING (file_path)
GROUP BY file_path, known_through
