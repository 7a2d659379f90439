-- Consecutive snapshot days of a subscription with different lower-cased statuses.
WITH d AS (SELECT id, base_date, min(lower(status)) AS status FROM daily_subscriptions
           WHERE id IS NOT NULL GROUP BY id, base_date),
l AS (SELECT *, lag(base_date) OVER (PARTITION BY id ORDER BY base_date) AS from_date,
             lag(status) OVER (PARTITION BY id ORDER BY base_date) AS from_status FROM d)
SELECT id, from_date, base_date AS to_date, from_status, status AS to_status
FROM l WHERE from_date IS NOT NULL AND from_status IS DISTINCT FROM status
