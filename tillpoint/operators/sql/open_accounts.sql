SELECT 'ACC-' || CAST(1000 + row_number() OVER (ORDER BY app_id) AS VARCHAR) AS account_number,
       app_id, holder, account_type, coalesce(opening_balance, 0) AS opening_balance
FROM account_applications
WHERE coalesce(opening_balance, 0) >= 0
  AND holder IS NOT NULL AND regexp_full_match(holder, '[A-ZА-ЯЁ][a-zа-яё]+ [A-ZА-ЯЁ][a-zа-яё]+')
  AND account_type IN ('checking', 'savings')
