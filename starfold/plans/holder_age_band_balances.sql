-- Balances at 2020-12-31 by the owner's ten-year age band and currency.
WITH l AS (SELECT DISTINCT * FROM ledger_entries WHERE transaction_date <= DATE '2020-12-31'),
b AS (SELECT account_id, sum(amount) AS balance FROM l GROUP BY account_id),
r AS (SELECT a.id, a.customer_id, a.currency_id, b.balance, h.date_of_birth
      FROM accounts a JOIN b ON b.account_id = a.id
      LEFT JOIN account_holders h ON h.id = a.customer_id WHERE b.balance IS NOT NULL)
SELECT CAST(floor(date_diff('year', date_of_birth, DATE '2020-12-31') / 10) * 10 AS INTEGER) AS band,
       currency_id, count(DISTINCT customer_id) AS holders, count(*) AS accounts,
       CAST(sum(balance) AS DECIMAL(38,6)) AS balance_total
FROM r GROUP BY 1, 2
