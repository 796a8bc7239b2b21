-- Outflows per year and Sunday-start week with week 1 holding 1 January.
WITH l AS (SELECT DISTINCT * FROM ledger_entries
           WHERE amount < 0 AND transaction_date BETWEEN DATE '2000-01-01' AND DATE '2029-12-31')
SELECT CAST(year(transaction_date) AS INTEGER) AS "Year",
       CAST(floor((dayofyear(transaction_date)
                   + dayofweek(date_trunc('year', transaction_date)) - 1) / 7) + 1 AS TINYINT)
         AS WeekOfYear,
       count(*) AS outflows, CAST(sum(amount) AS DECIMAL(38,6)) AS outflow_amount,
       count(DISTINCT account_id) AS accounts
FROM l GROUP BY 1, 2
