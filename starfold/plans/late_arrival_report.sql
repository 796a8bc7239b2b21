-- Rows dated by 2020-06-30 but recorded from 2020-07-01 up to 2020-12-31 (UTC).
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS late_rows,
       count(DISTINCT account_id) AS accounts, CAST(sum(amount) AS DECIMAL(38,6)) AS amount_sum,
       CAST(max(CAST(timezone('UTC', recorded_at) AS DATE) - transaction_date) AS INTEGER)
         AS max_delay_days
FROM l
WHERE transaction_date <= DATE '2020-06-30'
  AND recorded_at >= TIMESTAMPTZ '2020-07-01 00:00:00+00'
  AND recorded_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
GROUP BY 1
