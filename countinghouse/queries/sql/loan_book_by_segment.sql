WITH borrowers AS (
    SELECT DISTINCT ON (account_id) account_id, sex, birth_date, district_id
    FROM bank_disposition JOIN bank_client USING (client_id)
    WHERE type = 'Owner'
    ORDER BY client_id
)
SELECT region, sex, (floor((year(date) - year(birth_date)) / 10) * 10)::INT AS age_band,
       count(*) AS loan_count, coalesce(sum(amount), 0)::BIGINT AS loan_amount,
       count(*) FILTER (status IN ('B', 'D')) AS bad_count,
       coalesce(sum(amount) FILTER (status IN ('B', 'D')), 0)::BIGINT AS bad_amount
FROM (SELECT DISTINCT * FROM bank_loan)
LEFT JOIN borrowers USING (account_id)
LEFT JOIN bank_district ON district_id = district_code
GROUP BY ALL
