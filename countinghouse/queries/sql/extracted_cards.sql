-- The accepted lines of the card extract, as card rows.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS raw,
           [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x
            IN raw] AS f
    FROM card_extract
    WHERE line_no <> 1
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(f[1], '-?\d+') THEN try_cast(f[1] AS BIGINT) END AS card_id,
       CASE WHEN regexp_full_match(f[2], '-?\d+') THEN try_cast(f[2] AS BIGINT) END AS disp_id,
       coalesce(MAP {'junior': 'Silver', 'classic': 'Gold', 'gold': 'Diamond'}[f[3]], f[3]) AS type,
       CASE WHEN regexp_full_match(f[4], '\d{6} \d\d:\d\d:\d\d')
            THEN (try_strptime('19' || f[4], '%Y%m%d %H:%M:%S') + INTERVAL 24 YEAR)::DATE END
                AS issued
FROM split
WHERE array_to_string(raw, ';') = line_text
  AND [x IS NULL FOR x IN f] = [card_id IS NULL, disp_id IS NULL, type IS NULL, issued IS NULL]
