-- Open accounts at 2020-12-31 with no distinct ledger row dated after 2020-06-30.
WITH l AS (SELECT DISTINCT * FROM ledger_entries WHERE transaction_date <= DATE '2020-12-31'),
ids AS (SELECT DISTINCT id FROM account_extracts
        WHERE extract_date = (SELECT max(extract_date) FROM account_extracts
                              WHERE extract_date <= DATE '2020-12-31')),
s AS (SELECT account_id, max(transaction_date) AS last_date,
             CAST(sum(amount) AS DECIMAL(38,6)) AS balance FROM l GROUP BY account_id)
SELECT ids.id AS account_id, s.last_date, s.balance
FROM ids LEFT JOIN s ON s.account_id = ids.id
WHERE s.last_date IS NULL OR s.last_date <= DATE '2020-06-30'
