-- Ten accounts with the largest outflow per month.
WITH l AS (SELECT DISTINCT * FROM ledger_entries WHERE amount < 0),
p AS (SELECT date_trunc('month', transaction_date)::DATE AS month, account_id,
             CAST(abs(sum(amount)) AS DECIMAL(38,6)) AS outflow FROM l GROUP BY 1, 2)
SELECT month, place, account_id, outflow FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY outflow DESC, account_id) AS INTEGER)
    AS place FROM p) WHERE place <= 10
