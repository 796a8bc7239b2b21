-- Control totals of the raw ledger per month.
WITH d AS (SELECT DISTINCT * FROM ledger_entries)
SELECT r.month, r.raw_rows, d2.distinct_ids, d2.accounts, d2.net_amount, d2.null_amounts
FROM (SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS raw_rows
      FROM ledger_entries GROUP BY 1) r
JOIN (SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS distinct_ids,
             count(DISTINCT account_id) AS accounts,
             CAST(sum(amount) AS DECIMAL(38,6)) AS net_amount,
             count(*) FILTER (WHERE amount IS NULL) AS null_amounts
      FROM d GROUP BY 1) d2 ON d2.month = r.month
