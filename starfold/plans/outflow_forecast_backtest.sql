-- Errors of the monthly outflow forecast in 2020, beside repeating the month before.
WITH ledger AS (
    SELECT DISTINCT id, account_id, transaction_date, amount, recorded_at FROM ledger_entries
), targets AS (
    SELECT t.month, CAST(max(date_trunc('month', l.transaction_date)) AS DATE) AS latest
    FROM (SELECT CAST(range AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 MONTH)) t
    JOIN ledger l ON l.transaction_date < t.month AND l.transaction_date <= CAST(timezone('UTC', l.recorded_at) AS DATE)
    GROUP BY t.month
), flows AS (
    SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, -sum(amount) AS outflow
    FROM ledger WHERE amount < 0 GROUP BY ALL
), forecasts AS (
    SELECT f.account_id, t.month,
           round(sum(CAST(outflow AS DOUBLE) * power(0.5, date_diff('month', f.month, latest))) / (2 - power(0.5, 11)), 2) AS forecast
    FROM flows f JOIN targets t ON f.month <= latest AND f.month > latest - INTERVAL 12 MONTH
    GROUP BY ALL
), firsts AS (
    SELECT account_id, min(transaction_date) AS first_day FROM ledger GROUP BY account_id
)
SELECT t.month, a.currency_id, count(*) AS accounts,
       sum(coalesce(now.outflow, 0)) AS actual_outflow,
       sum(abs(coalesce(now.outflow, 0) - coalesce(before.outflow, 0))) AS guess_error,
       CAST(sum(abs(coalesce(now.outflow, 0) - CAST(coalesce(p.forecast, 0) AS DECIMAL(28, 6)))) AS DOUBLE) AS forecast_error
FROM accounts a
JOIN firsts ON firsts.account_id = a.id
JOIN targets t ON firsts.first_day < t.month
LEFT JOIN flows now ON now.account_id = a.id AND now.month = t.month
LEFT JOIN flows before ON before.account_id = a.id AND before.month = t.month - INTERVAL 1 MONTH
LEFT JOIN forecasts p ON p.account_id = a.id AND p.month = t.month
GROUP BY t.month, a.currency_id
