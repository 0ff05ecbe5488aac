WITH owners AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY account_id) AS share
    FROM (
        SELECT DISTINCT account_id, client_id, sex, region
        FROM bank_disposition JOIN bank_client USING (client_id)
        LEFT JOIN bank_district ON district_code = district_id
        WHERE type = 'Owner'
    )
)
SELECT year(date)::INT AS txn_year, quarter(date)::INT AS txn_quarter, bank, account_type, sex,
       region, sum(coalesce(share, 1)) AS weighted_txns,
       coalesce(sum(coalesce(share, 1) * amount), 0) AS amount_total,
       sum(coalesce(share, 1) * cost) AS total_cost
FROM $priced_entries
LEFT JOIN (SELECT DISTINCT account_id, account_type FROM bank_account) USING (account_id)
LEFT JOIN owners USING (account_id)
GROUP BY ALL
