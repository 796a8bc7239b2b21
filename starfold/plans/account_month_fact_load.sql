-- Monthly account snapshot fact: flows summed up once for each account and month, the balance as
-- their running total, and keys from the statements of the four dimension loads.
WITH entries AS (
  SELECT DISTINCT e.id, e.account_id, last_day(e.transaction_date) AS month_end, e.amount,
         coalesce(upper(rtrim(t.name)) = 'ATM', false) AS at_atm
  FROM ledger_entries e
  LEFT JOIN locations p ON p.id = e.location_id
  LEFT JOIN location_types t ON t.id = p.location_type_id
), months AS (
  SELECT account_id, month_end, sum(amount) AS net,
         count(*) FILTER (amount > 0) AS inflows, sum(amount) FILTER (amount > 0) AS inflow,
         count(*) FILTER (amount < 0) AS outflows, sum(amount) FILTER (amount < 0) AS outflow,
         count(*) FILTER (amount < 0 AND at_atm) AS atm_outflows,
         sum(amount) FILTER (amount < 0 AND at_atm) AS atm_outflow
  FROM entries GROUP BY account_id, month_end
), balances AS (
  SELECT *, sum(net) OVER (PARTITION BY account_id ORDER BY month_end) AS balance FROM months
)
SELECT row_number() OVER (ORDER BY a.id, b.month_end) AS AccountDetailsKey,
       CustomerKey, CurrencyKey, EmployeeKey, AccountKey, b.month_end AS DateKey,
       CAST(balance AS DECIMAL(18,2)) AS CurrentBalance,
       CAST(inflows AS INTEGER) AS InflowTransactionsQuantity,
       CAST(coalesce(inflow, 0) AS DECIMAL(18,6)) AS InflowAmount,
       CAST(outflows AS INTEGER) AS OutflowTransactionsQuantity,
       CAST(coalesce(outflow, 0) AS DECIMAL(18,6)) AS OutflowAmount,
       CAST(atm_outflows AS INTEGER) AS OutflowTransactionsQuantityATM,
       CAST(coalesce(atm_outflow, 0) AS DECIMAL(18,6)) AS OutflowAmountATM
FROM balances b
JOIN accounts a ON a.id = b.account_id
JOIN {customer_dimension_load} customer ON customer.CustomerID = a.customer_id
JOIN {currency_dimension_load} currency ON currency.CurrencyID = a.currency_id
JOIN {employee_dimension_load} employee ON employee.EmployeeID = a.employee_id
JOIN {account_dimension_load} account ON account.AccountID = a.id
WHERE b.month_end BETWEEN DATE '2000-01-31' AND DATE '2029-12-31'
