WITH accounts AS (
    SELECT DISTINCT account_id, district_id FROM bank_account
), entries AS (
    FROM bank_txn JOIN accounts USING (account_id)
), loans AS (
    FROM (SELECT DISTINCT * FROM bank_loan) JOIN accounts USING (account_id)
), figures AS (
    SELECT district_code, district_name, region, no_of_inhabitants,
           (SELECT count(DISTINCT client_id) FROM bank_client WHERE district_id = district_code)
               AS client_count,
           (SELECT count(*) FROM accounts WHERE district_id = district_code) AS account_count,
           (SELECT count(*) FROM entries WHERE district_id = district_code) AS txn_count,
           coalesce((SELECT sum(amount) FROM entries WHERE district_id = district_code), 0)::BIGINT
               AS txn_amount,
           coalesce((SELECT sum(amount) FROM loans WHERE district_id = district_code), 0)::BIGINT
               AS loan_amount,
           coalesce((SELECT sum(amount)
                     FROM loans WHERE district_id = district_code AND status IN ('B', 'D')),
                    0)::BIGINT AS bad_loan_amount
    FROM bank_district
)
SELECT * EXCLUDE no_of_inhabitants,
       1000 * client_count / nullif(no_of_inhabitants, 0) AS clients_per_1000,
       (rank() OVER (PARTITION BY region ORDER BY txn_amount DESC))::INT AS region_rank
FROM figures
