SELECT year(issued)::INT AS issue_year FROM bank_card GROUP BY ALL
