SELECT account_number, TIMESTAMP '2025-01-01 00:00:00' AS ts, 'interest' AS type,
       opening_balance * 5.0 / 100 AS amount, opening_balance + opening_balance * 5.0 / 100 AS balance, 'success' AS status
FROM accounts WHERE account_type = 'savings' AND opening_balance * 5.0 / 100 <> 0
