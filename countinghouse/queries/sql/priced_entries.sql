-- The cleaned ledger with the standard processing charges by type, amount and operation.
SELECT t.*,
       (if(type = 'Withdrawal', 3, 2)
        + coalesce((SELECT min(fee)
                    FROM (VALUES (1000, 0.5), (10000, 1), (50000, 2)) bands (up_to, fee)
                    WHERE amount <= up_to), 3)
        + coalesce(charges.fee, 0))::DECIMAL(18, 2) AS cost
FROM $clean_transactions t
LEFT JOIN (
    VALUES ('Withdrawal in cash', 1), ('Remittance to Another Bank', 2), ('Interest Credit', -1),
           ('Electronic funds transfer (EFT)', 0.5), ('Credit in cash', 1),
           ('Credit card withdrawal', 2)
) charges (operation, fee) USING (operation)
