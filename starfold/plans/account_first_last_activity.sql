-- First and last date and row count of every account in accounts or the ledger.
WITH l AS (SELECT DISTINCT * FROM ledger_entries),
ids AS (SELECT id AS account_id FROM accounts UNION SELECT account_id FROM l)
SELECT i.account_id, min(l.transaction_date) AS first_date, max(l.transaction_date) AS last_date,
       count(l.id) AS entries, i.account_id IN (SELECT id FROM accounts) AS known
FROM ids i LEFT JOIN l ON l.account_id = i.account_id GROUP BY i.account_id
