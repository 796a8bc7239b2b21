-- Share of monthly outflows on Saturdays and Sundays.
WITH l AS (SELECT DISTINCT * FROM ledger_entries WHERE amount < 0)
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS outflows,
       count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS weekend_outflows,
       CAST(count(*) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)) AS DOUBLE) / count(*)
         AS count_share,
       CAST(coalesce(sum(amount) FILTER (WHERE dayofweek(transaction_date) IN (0, 6)), 0) AS DOUBLE)
         / CAST(sum(amount) AS DOUBLE) AS amount_share
FROM l GROUP BY 1
