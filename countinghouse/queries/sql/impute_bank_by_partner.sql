SELECT trans_id, account_id, account, inferred_bank,
       coalesce(votes, 0) AS votes, coalesce(evidence, 0)::BIGINT AS evidence_count
FROM bank_txn LEFT JOIN $partner_banks USING (account)
WHERE bank IS NULL AND account IS NOT NULL
