SELECT app_id, holder, account_type, opening_balance,
  CASE WHEN coalesce(opening_balance, 0) < 0 THEN 'negative_balance'
       WHEN holder IS NULL OR NOT regexp_full_match(holder, '[A-ZА-ЯЁ][a-zа-яё]+ [A-ZА-ЯЁ][a-zа-яё]+') THEN 'bad_holder'
       WHEN account_type IS NULL OR account_type NOT IN ('checking', 'savings') THEN 'bad_account_type' END AS reason
FROM account_applications
