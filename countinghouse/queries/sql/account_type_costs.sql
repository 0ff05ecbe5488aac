SELECT account_type, count(DISTINCT account_id) AS account_count, count(cost) AS txn_count,
       coalesce(sum(cost), 0) AS processing_total,
       coalesce(sum(amount) FILTER (operation = 'Interest Credit'), 0)::BIGINT AS interest_total,
       (processing_total + interest_total) / account_count AS cost_per_account
FROM (SELECT DISTINCT account_id, account_type FROM bank_account)
LEFT JOIN $priced_entries USING (account_id)
GROUP BY account_type
