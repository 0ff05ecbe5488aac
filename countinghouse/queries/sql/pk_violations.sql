SELECT table_name, key_value, count(*) AS row_count
FROM $table_keys
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
