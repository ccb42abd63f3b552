SELECT account_number, account_type, opening_balance FROM accounts ORDER BY account_number LIMIT 1000
