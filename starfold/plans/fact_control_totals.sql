-- Monthly control totals of the fact as the full load builds it.
SELECT DateKey, count(*) AS fact_rows, sum(InflowTransactionsQuantity) AS inflow_count,
       CAST(sum(InflowAmount) AS DECIMAL(38,6)) AS inflow_amount,
       sum(OutflowTransactionsQuantity) AS outflow_count,
       CAST(sum(OutflowAmount) AS DECIMAL(38,6)) AS outflow_amount,
       sum(OutflowTransactionsQuantityATM) AS atm_count,
       CAST(sum(OutflowAmountATM) AS DECIMAL(38,6)) AS atm_amount,
       CAST(sum(CurrentBalance) AS DECIMAL(38,2)) AS balance_total
FROM {account_month_fact_load} f GROUP BY DateKey
