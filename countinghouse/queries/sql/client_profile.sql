WITH held AS (
    SELECT DISTINCT client_id AS holder, account_id
    FROM bank_disposition WHERE account_id IS NOT NULL
), entries AS (
    FROM $clean_transactions JOIN held USING (account_id)
), last_balances AS (
    SELECT holder, first(balance ORDER BY date DESC, trans_id DESC NULLS LAST, balance DESC)
        AS balance
    FROM entries
    WHERE date IS NOT NULL AND balance IS NOT NULL
    GROUP BY holder, account_id
), loans AS (
    FROM (SELECT DISTINCT * FROM bank_loan) JOIN held USING (account_id)
)
SELECT client_id,
       (SELECT count(*) FROM held WHERE holder = client_id) AS account_count,
       (SELECT count(DISTINCT card_id) FROM bank_card JOIN bank_disposition d USING (disp_id)
        WHERE d.client_id = c.client_id) AS card_count,
       coalesce((SELECT sum(amount) FROM loans WHERE holder = client_id), 0)::BIGINT AS loan_amount,
       (SELECT count(*) FROM entries WHERE holder = client_id) AS txn_count,
       (SELECT max(date) FROM entries WHERE holder = client_id) AS last_txn_date,
       (SELECT sum(balance) FROM last_balances WHERE holder = client_id) AS current_balance
FROM (SELECT DISTINCT client_id FROM bank_client) c
