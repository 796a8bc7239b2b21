WITH entries AS (
    SELECT id, any_value(account_id) AS account_id, any_value(transaction_date) AS dated,
           any_value(amount) AS amount, any_value(recorded_at) AS recorded_at
    FROM ledger_entries GROUP BY id
), months AS (
    SELECT last_day(m::DATE) AS DateKey
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) AS s(m)
), balances AS (
    SELECT account_id, DateKey,
           sum(amount) FILTER (recorded_at < (DateKey + 1)::TIMESTAMPTZ) AS reported_balance,
           sum(amount) AS restated_balance,
           count(*) FILTER (recorded_at < (DateKey + 1)::TIMESTAMPTZ) AS on_time,
           count(*) AS entries
    FROM months JOIN entries ON dated <= DateKey
    GROUP BY account_id, DateKey
)
SELECT account_id, DateKey, reported_balance, restated_balance, entries - on_time AS late_entries
FROM balances
WHERE on_time > 0 AND reported_balance IS DISTINCT FROM restated_balance
