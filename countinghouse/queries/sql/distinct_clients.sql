SELECT client_id FROM bank_client GROUP BY client_id
