SELECT trans_id, type, operation, amount, cost AS processing_cost FROM $priced_entries
