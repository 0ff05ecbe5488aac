WITH ledger AS (FROM $clean_transactions)
SELECT account_id, account_type, last_activity,
       (SELECT max(date) FROM ledger) - coalesce(last_activity, date) AS idle_days
FROM (SELECT DISTINCT * FROM bank_account)
LEFT JOIN (
    SELECT account_id, max(date) AS last_activity
    FROM ledger
    WHERE operation IS DISTINCT FROM 'Interest Credit'
    GROUP BY account_id
) USING (account_id)
WHERE idle_days > 180
