WITH counts AS (
    SELECT bank, date_trunc('month', date)::DATE AS month_start, count(*) AS n
    FROM $clean_transactions
    WHERE date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT bank, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM counts
    GROUP BY bank
), months AS (
    SELECT k.bank, k.month_start, coalesce(n, 0) AS txn_count,
           lag(n, 1) OVER in_order AS month_ago, lag(n, 12) OVER in_order AS year_ago
    FROM calendar k
    LEFT JOIN counts c ON k.bank IS NOT DISTINCT FROM c.bank AND k.month_start = c.month_start
    WINDOW in_order AS (PARTITION BY k.bank ORDER BY k.month_start)
)
SELECT bank, month_start, txn_count,
       (sum(txn_count) OVER (PARTITION BY bank, year(month_start) ORDER BY month_start))::BIGINT
           AS ytd_count,
       sign(txn_count - month_ago)
           * ((20000 * abs(txn_count - month_ago) + month_ago) // (2 * month_ago)) / 100
           AS mom_pct,
       sign(txn_count - year_ago)
           * ((20000 * abs(txn_count - year_ago) + year_ago) // (2 * year_ago)) / 100
           AS yoy_pct
FROM months
