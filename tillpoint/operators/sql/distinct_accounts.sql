SELECT account_number, first_row_id, row_number() OVER (ORDER BY first_row_id) AS position
FROM (SELECT account_number, min(row_id) AS first_row_id FROM transaction_feed WHERE account_number IS NOT NULL GROUP BY account_number)
