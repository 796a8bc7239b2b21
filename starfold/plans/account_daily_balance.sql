-- End-of-day running balance per account and active day.
WITH l AS (SELECT DISTINCT * FROM ledger_entries),
d AS (SELECT account_id, transaction_date, sum(amount) AS day_net, count(*) AS entries
      FROM l GROUP BY account_id, transaction_date)
SELECT account_id, transaction_date, CAST(day_net AS DECIMAL(38,6)) AS day_net,
       CAST((SELECT sum(x.amount) FROM l x WHERE x.account_id = d.account_id
             AND x.transaction_date <= d.transaction_date) AS DECIMAL(38,6)) AS balance,
       entries
FROM d
