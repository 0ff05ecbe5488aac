SELECT txn_month, txn_year, bank, tot_txns, earlier AS prev_month_txn,
       sign(tot_txns - earlier)
           * ((20000 * abs(tot_txns - earlier) + earlier) // nullif(2 * earlier, 0)) / 100
           AS mom_growth_pct
FROM (
    SELECT *, lag(tot_txns) OVER kpi_order AS earlier
    FROM $banking_kpi
    WINDOW kpi_order AS (PARTITION BY bank ORDER BY txn_year, txn_month, account_type NULLS LAST)
)
