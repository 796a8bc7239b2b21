-- Monthly split of distinct ledger rows by the sign of the amount.
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT date_trunc('month', transaction_date)::DATE AS month,
       count(*) FILTER (WHERE amount > 0) AS inflows, count(*) FILTER (WHERE amount < 0) AS outflows,
       count(*) FILTER (WHERE amount = 0) AS zeros, count(*) FILTER (WHERE amount IS NULL) AS missing,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,6)) AS inflow_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,6)) AS outflow_amount
FROM l GROUP BY 1
