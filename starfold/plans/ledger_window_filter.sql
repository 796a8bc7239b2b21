-- Ledger rows dated in (2020-06-30, 2020-07-31], copies kept.
SELECT * FROM ledger_entries
WHERE transaction_date > DATE '2020-06-30' AND transaction_date <= DATE '2020-07-31'
