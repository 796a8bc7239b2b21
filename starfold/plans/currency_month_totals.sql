-- Monthly totals per currency code over the fact as the full load builds it.
SELECT c.Code, f.DateKey, count(*) AS active_accounts,
       CAST(sum(f.CurrentBalance) AS DECIMAL(38,2)) AS balance_total,
       CAST(sum(f.InflowAmount) AS DECIMAL(38,6)) AS inflow_amount,
       CAST(sum(f.OutflowAmount) AS DECIMAL(38,6)) AS outflow_amount
FROM {account_month_fact_load} f
JOIN {currency_dimension_load} c ON c.CurrencyKey = f.CurrencyKey GROUP BY 1, 2
