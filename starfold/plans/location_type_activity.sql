-- Monthly ledger activity per stored location type name.
WITH l AS (SELECT DISTINCT * FROM ledger_entries)
SELECT t.name AS type_name, date_trunc('month', l.transaction_date)::DATE AS month,
       count(*) AS entries,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.amount > 0), 0) AS DECIMAL(38,6)) AS inflow_amount,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.amount < 0), 0) AS DECIMAL(38,6)) AS outflow_amount,
       count(*) FILTER (WHERE l.amount IS NULL) AS null_amounts
FROM l LEFT JOIN locations lo ON lo.id = l.location_id
LEFT JOIN location_types t ON t.id = lo.location_type_id
GROUP BY 1, 2
