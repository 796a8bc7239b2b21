-- The stored totals in one pass over the ledger, with the last workday that brought each month a row.
WITH days AS (SELECT unnest([DATE '2020-06-30', DATE '2020-07-31', DATE '2020-08-31', DATE '2020-09-30',
                             DATE '2020-10-31', DATE '2020-11-30', DATE '2020-12-31']) AS workday),
atm AS (SELECT l.id FROM locations l JOIN location_types t ON t.id = l.location_type_id
        WHERE upper(rtrim(t.name)) = 'ATM'),
rows AS (SELECT DISTINCT ON (id) * FROM ledger_entries WHERE recorded_at < TIMESTAMP '2021-01-01')
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS entries,
       CAST(sum(amount) AS DECIMAL(38,6)) AS net_amount,
       count(*) FILTER (amount > 0) AS inflow_count,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DECIMAL(38,6)) AS inflow_amount,
       count(*) FILTER (amount < 0) AS outflow_count,
       CAST(coalesce(sum(amount) FILTER (amount < 0), 0) AS DECIMAL(38,6)) AS outflow_amount,
       count(*) FILTER (amount < 0 AND location_id IN (SELECT id FROM atm)) AS atm_count,
       CAST(coalesce(sum(amount) FILTER (amount < 0 AND location_id IN (SELECT id FROM atm)), 0) AS DECIMAL(38,6)) AS atm_amount,
       max((SELECT min(workday) FROM days WHERE workday >= CAST(recorded_at AS DATE))) AS changed_on
FROM rows GROUP BY ALL
