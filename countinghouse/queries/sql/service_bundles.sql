WITH RECURSIVE used AS (
    SELECT account_id, 'op:' || operation AS service FROM bank_txn
    UNION
    SELECT account_id, 'for:' || purpose FROM bank_txn
), sets AS (
    SELECT account_id, [service] AS services FROM used
    UNION ALL
    SELECT account_id, list_append(services, service)
    FROM sets JOIN used USING (account_id)
    WHERE service > services[-1] AND len(services) < 4
), counts AS (
    SELECT services, count(*) AS account_count,
           (SELECT count(DISTINCT account_id) FROM bank_txn) AS population
    FROM sets
    WHERE len(services) > 1
    GROUP BY services
)
SELECT array_to_string(services, ' | ') AS bundle, len(services)::INT AS bundle_size, account_count,
       account_count / population AS support
FROM counts
WHERE 5 * account_count >= population
