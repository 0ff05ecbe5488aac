WITH cards AS (
    SELECT account_id, card_id, c.type AS card_type, issued
    FROM bank_card c JOIN bank_disposition USING (disp_id)
), attributed AS (
    SELECT date, amount, card_id, card_type
    FROM (SELECT *, row_number() OVER () AS entry FROM $clean_transactions) t
    LEFT JOIN cards c ON c.account_id = t.account_id AND issued <= date
    WHERE operation = 'Credit card withdrawal'
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY issued DESC, card_id DESC) = 1
)
SELECT year(date)::INT AS txn_year, card_id IS NOT NULL AS has_card, card_type,
       count(*) AS withdrawal_count, coalesce(sum(amount), 0)::BIGINT AS amount_total,
       count(DISTINCT card_id) AS cards_used
FROM attributed
GROUP BY ALL
