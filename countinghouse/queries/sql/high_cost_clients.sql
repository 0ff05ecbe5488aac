WITH usage AS (
    SELECT client_id, year(date)::INT AS txn_year, operation, count(*) AS n, sum(cost) AS cost
    FROM $priced_entries
    JOIN (SELECT DISTINCT account_id, client_id FROM bank_disposition WHERE type = 'Owner')
        USING (account_id)
    WHERE cost >= 7 AND date IS NOT NULL AND client_id IS NOT NULL
    GROUP BY ALL
)
SELECT client_id, txn_year, sum(n)::BIGINT AS high_cost_count, sum(cost) AS high_cost_total,
       first(operation ORDER BY n DESC, operation) AS top_operation
FROM usage
GROUP BY ALL
HAVING sum(n) >= 6
