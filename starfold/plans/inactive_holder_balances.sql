-- Accounts of inactive holders with a non-zero balance at 2020-12-31.
WITH l AS (SELECT DISTINCT * FROM ledger_entries WHERE transaction_date <= DATE '2020-12-31'),
b AS (SELECT account_id, sum(amount) AS balance FROM l GROUP BY account_id)
SELECT a.id AS account_id, a.customer_id, CAST(b.balance AS DECIMAL(38,6)) AS balance
FROM accounts a JOIN b ON b.account_id = a.id JOIN account_holders h ON h.id = a.customer_id
WHERE h.is_active = false AND b.balance IS NOT NULL AND b.balance <> 0
