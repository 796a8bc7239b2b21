WITH holders AS (
    SELECT DATE '1753-01-01' AS day, id, city_id FROM account_holders
    UNION
    SELECT extract_date, id, city_id FROM account_holder_extracts
), days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM holders)
), moves AS (
    SELECT d.day, a.id, c.region AS from_region, e.region AS to_region
    FROM days d JOIN holders a ON a.day = d.before JOIN holders b ON b.day = d.day AND b.id = a.id
    JOIN cities c ON c.id = a.city_id JOIN cities e ON e.id = b.city_id
    WHERE c.region <> e.region
), held AS (
    SELECT DATE '1753-01-01' AS day, id, customer_id, currency_id FROM accounts
    UNION
    SELECT extract_date, id, customer_id, currency_id FROM account_extracts
), moved AS (
    SELECT m.*, h.id AS account_id, h.currency_id
    FROM moves m JOIN held h ON h.customer_id = m.id
     AND h.day = (SELECT max(day) FROM held WHERE held.day <= m.day)
), entries AS (
    SELECT DISTINCT id, account_id, transaction_date, amount FROM ledger_entries
), balances AS (
    SELECT m.day, m.account_id, sum(e.amount) AS balance
    FROM moved m JOIN entries e ON e.account_id = m.account_id AND e.transaction_date <= m.day
    GROUP BY ALL
)
SELECT m.day AS extract_date, from_region, to_region, currency_id, count(DISTINCT m.id) AS customers,
       count(*) AS accounts, coalesce(sum(balance), 0) AS balance
FROM moved m LEFT JOIN balances b ON b.day = m.day AND b.account_id = m.account_id
GROUP BY ALL
