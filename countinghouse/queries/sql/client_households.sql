WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, account_id
    FROM bank_disposition SEMI JOIN bank_client USING (client_id)
), reach AS (
    SELECT client_id, client_id AS member FROM bank_client
    UNION
    SELECT r.client_id, other.client_id
    FROM reach r JOIN links own ON own.client_id = r.member JOIN links other USING (account_id)
)
SELECT client_id, min(member) AS household_id, count(*) AS household_size
FROM reach GROUP BY client_id
