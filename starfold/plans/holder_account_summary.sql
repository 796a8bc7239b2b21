-- One line per holder summarising the accounts they own.
SELECT h.id AS customer_id, count(a.id) AS accounts, count(DISTINCT a.currency_id) AS currencies,
       CAST(coalesce(sum(a.allowed_overdraft), 0) AS DECIMAL(38,2)) AS overdraft_total,
       count(a.id) FILTER (WHERE a.allowed_overdraft IS NULL) AS missing_overdraft
FROM account_holders h LEFT JOIN accounts a ON a.customer_id = h.id GROUP BY h.id
