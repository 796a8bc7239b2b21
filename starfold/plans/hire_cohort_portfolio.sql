-- Portfolio of staff per hire year.
WITH s AS (SELECT id, CAST(year(hire_date) AS INTEGER) AS hire_year FROM staff),
a AS (SELECT s.hire_year, a.* FROM accounts a JOIN s ON a.employee_id = s.id)
SELECT o.hire_year, o.officers, coalesce(m.accounts, 0) AS accounts,
       coalesce(m.holders, 0) AS holders,
       CAST(coalesce(m.od, 0) AS DECIMAL(38,2)) AS overdraft_total
FROM (SELECT hire_year, count(*) AS officers FROM s GROUP BY hire_year) o
LEFT JOIN (SELECT hire_year, count(*) AS accounts, count(DISTINCT customer_id) AS holders,
                  sum(allowed_overdraft) AS od FROM a GROUP BY hire_year) m
  ON o.hire_year IS NOT DISTINCT FROM m.hire_year
