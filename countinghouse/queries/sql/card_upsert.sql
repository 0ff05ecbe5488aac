WITH changes AS (
    SELECT DISTINCT ON (card_id) card_id, disp_id, type, issued
    FROM $extracted_cards
    WHERE card_id IS NOT NULL
    ORDER BY file_path DESC, line_no DESC
), cards AS (SELECT DISTINCT * FROM bank_card)
SELECT n.*, CASE WHEN o.card_id IS NULL THEN 'inserted'
                 WHEN (n.disp_id, n.type, n.issued) IS DISTINCT FROM (o.disp_id, o.type, o.issued)
                     THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM changes n LEFT JOIN cards o ON n.card_id = o.card_id
UNION ALL
SELECT *, 'unchanged' FROM cards ANTI JOIN changes USING (card_id)
