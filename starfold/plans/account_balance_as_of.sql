-- Balance, row count and last date per account from distinct rows dated up to 2020-12-31.
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT account_id, CAST(sum(amount) AS DECIMAL(38,6)) AS balance, count(*) AS entry_count,
       max(transaction_date) AS last_date
FROM l WHERE transaction_date <= DATE '2020-12-31' GROUP BY account_id
