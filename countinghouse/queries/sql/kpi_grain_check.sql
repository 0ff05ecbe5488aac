SELECT count(*) AS group_count FROM $banking_kpi
