FROM $clean_transactions WHERE bank IS NULL
