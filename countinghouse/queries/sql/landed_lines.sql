-- The data lines of the landed files, with their unquoted fields and any reason to reject them.
WITH routes (folder, table_name, kinds) AS (
    -- A letter per column: integer, date, text, money or ratio.
    VALUES ('trnx', 'bank_txn', 'iidttimtti'), ('Account', 'bank_account', 'iitdtt'),
           ('client', 'bank_client', 'itdi'), ('disp', 'bank_disposition', 'iiit'),
           ('card', 'bank_card', 'iitd'), ('order', 'bank_order', 'iitim'),
           ('loan', 'bank_loan', 'iidiiit'), ('district', 'bank_district', 'ittiiiiiiriiii')
), split AS (
    SELECT s.*, table_name, kinds,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS bare,
           [CASE WHEN f NOT IN ('', 'NULL', 'null') THEN f END FOR f IN bare] AS fields
    FROM stage_line s
    JOIN routes ON starts_with(file_path, folder || '/')
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_path, line_no, table_name, line_text, fields,
       CASE WHEN array_to_string(raw, ',') <> line_text OR len(raw) <> len(kinds) THEN 'shape'
            WHEN NOT list_bool_and(list_transform(fields, lambda f, place:
                f IS NULL OR kinds[place] = 't' OR CASE kinds[place]
                    WHEN 'd' THEN regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001'
                                  AND try_cast(f AS DATE) IS NOT NULL
                    ELSE regexp_full_match(f, '-?\d+(\.\d+)?') AND CASE kinds[place]
                        WHEN 'i' THEN try_cast(try_cast(f AS DECIMAL(38, 0)) AS BIGINT) IS NOT NULL
                        WHEN 'm' THEN coalesce(
                            abs(try_cast(f AS DECIMAL(38, 2))) < 10000000000000000, false)
                        ELSE coalesce(isfinite(try_cast(f AS DOUBLE)), false) END
                    END)) THEN 'value'
       END AS reason
FROM split
