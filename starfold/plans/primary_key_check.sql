-- Keys held by several rows or with NULL parts, in the ledger and the account extracts.
SELECT 'ledger_entries' AS table_name, coalesce(CAST(id AS VARCHAR), '') AS key_value,
       count(*) AS row_count, count(DISTINCT ledger_entries) = 1 AS identical
FROM ledger_entries GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'account_extracts', coalesce(strftime(extract_date, '%Y-%m-%d'), '') || '|'
       || coalesce(CAST(id AS VARCHAR), ''), count(*), count(DISTINCT account_extracts) = 1
FROM account_extracts GROUP BY extract_date, id
HAVING count(*) > 1 OR id IS NULL OR extract_date IS NULL
