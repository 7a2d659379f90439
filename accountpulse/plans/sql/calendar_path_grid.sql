-- uses: _ledger
-- Every (date, path) slot of the window with its number of ledger rows.
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-07-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
paths AS (SELECT unnest(['sessions', 'content', 'home', 'session', 'access', 'journey', 'chat', 'payment', 'welcome',
                         'mood_tracker', 'ibc', 'daily_subscriptions', 'portal', 'business_charge', 'b2b_saas']) AS path),
counts AS (SELECT date, path, count(*) AS n FROM ledger GROUP BY date, path)
SELECT days.date, paths.path, CAST(coalesce(counts.n, 0) AS BIGINT) AS fact_rows
FROM days CROSS JOIN paths LEFT JOIN counts ON counts.date = days.date AND counts.path = paths.path
