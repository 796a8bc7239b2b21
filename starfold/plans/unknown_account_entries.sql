-- Ledger rows of accounts in neither accounts nor account_extracts.
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT account_id, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,6)) AS amount_sum,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM l
WHERE account_id NOT IN (SELECT id FROM accounts UNION SELECT id FROM account_extracts)
GROUP BY account_id
