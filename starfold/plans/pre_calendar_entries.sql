-- Per account, distinct rows dated outside 2000-01-01 .. 2029-12-31.
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT account_id, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,6)) AS amount_sum,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM l WHERE transaction_date < DATE '2000-01-01' OR transaction_date > DATE '2029-12-31'
GROUP BY account_id
