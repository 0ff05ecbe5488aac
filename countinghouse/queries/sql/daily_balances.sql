-- Every account's balance on every day from its first entry to the end of the ledger.
WITH day_ends AS (
    SELECT account_id, date, count(*) AS entries,
           first(balance ORDER BY trans_id DESC NULLS LAST, balance DESC) AS balance
    FROM $clean_transactions
    WHERE COLUMNS(['account_id', 'date', 'balance']) IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT account_id,
           unnest(generate_series(min(date), (SELECT max(date) FROM day_ends),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM day_ends
    GROUP BY account_id
)
SELECT c.account_id, day, balance, date AS balance_date, if(day = date, entries, 0) AS entries
FROM calendar c ASOF JOIN day_ends e ON c.account_id = e.account_id AND day >= date
