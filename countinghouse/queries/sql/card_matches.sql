-- Every cleaned entry with every card on its account.
SELECT c.type AS card_type, card_id, client_id, trans_id, bank, balance, amount
FROM bank_card c JOIN bank_disposition USING (disp_id) JOIN $clean_transactions USING (account_id)
