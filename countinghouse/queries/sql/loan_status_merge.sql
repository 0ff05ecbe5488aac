WITH changes AS (
    SELECT DISTINCT ON (loan_id) *
    FROM $extracted_loans
    WHERE loan_id IS NOT NULL AND status IS NOT NULL
    ORDER BY file_path DESC, line_no DESC
), merged AS (
    SELECT if(c.loan_id IS NULL, 'untouched', 'matched') AS outcome, l.status AS old_status,
           coalesce(c.status, l.status) AS new_status, l.amount
    FROM (SELECT DISTINCT * FROM bank_loan) l LEFT JOIN changes c ON l.loan_id = c.loan_id
    UNION ALL
    SELECT 'inserted', NULL, status, amount FROM changes ANTI JOIN bank_loan USING (loan_id)
)
SELECT outcome, old_status, new_status, count(*) AS loan_count,
       coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM merged
GROUP BY ALL
