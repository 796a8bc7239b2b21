-- Account dimension: accounts whose number fits 20 characters, keyed by id.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS AccountKey, id AS AccountID,
       account_number AS AccountNumber, allowed_overdraft AS AllowedOverdraft
FROM accounts
WHERE coalesce(length(account_number) <= 20, true)
