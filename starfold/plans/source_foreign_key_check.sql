-- Orphan child values per reference.
WITH ids AS (SELECT id FROM accounts UNION SELECT id FROM account_extracts)
SELECT 'accounts.customer_id' AS child, customer_id AS value, count(*) AS row_count FROM accounts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM account_holders) GROUP BY 2
UNION ALL SELECT 'account_extracts.customer_id', customer_id, count(*) FROM account_extracts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM account_holders) GROUP BY 2
UNION ALL SELECT 'accounts.currency_id', currency_id, count(*) FROM accounts
  WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currencies) GROUP BY 2
UNION ALL SELECT 'account_extracts.currency_id', currency_id, count(*) FROM account_extracts
  WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currencies) GROUP BY 2
UNION ALL SELECT 'accounts.employee_id', employee_id, count(*) FROM accounts
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM staff) GROUP BY 2
UNION ALL SELECT 'account_extracts.employee_id', employee_id, count(*) FROM account_extracts
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM staff) GROUP BY 2
UNION ALL SELECT 'ledger_entries.account_id', account_id, count(*) FROM ledger_entries
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM ids) GROUP BY 2
UNION ALL SELECT 'ledger_entries.location_id', location_id, count(*) FROM ledger_entries
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations) GROUP BY 2
UNION ALL SELECT 'locations.location_type_id', location_type_id, count(*) FROM locations
  WHERE location_type_id IS NOT NULL AND location_type_id NOT IN (SELECT id FROM location_types)
  GROUP BY 2
UNION ALL SELECT 'locations.city_id', city_id, count(*) FROM locations
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities) GROUP BY 2
UNION ALL SELECT 'account_holders.city_id', city_id, count(*) FROM account_holders
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities) GROUP BY 2
UNION ALL SELECT 'staff.city_id', city_id, count(*) FROM staff
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities) GROUP BY 2
