-- Per UTC month and user: distinct paid sessions and distinct contents before local midnight of
-- 2026-12-15, per (contract, subscription) on each side, paired on month and user only.
WITH s AS (
    SELECT CAST(date_trunc('month', timezone('UTC', day)) AS DATE) AS base_month, profileId AS user_id,
           contract_id AS session_contract_id, subscription_subscriptionId AS subscription_id,
           count(DISTINCT event_id) AS paid_sessions
    FROM sessions
    WHERE status = 'paid' AND profileId IS NOT NULL AND event_id IS NOT NULL
      AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00'
    GROUP BY ALL),
k AS (
    SELECT CAST(date_trunc('month', timezone('UTC', base_date)) AS DATE) AS base_month, user_id,
           contract_id AS content_contract_id, subscription_id AS content_subscription_id,
           count(DISTINCT content_id) AS contents
    FROM app_actions
    WHERE source = 'content' AND user_id IS NOT NULL AND content_id IS NOT NULL
      AND base_date < TIMESTAMPTZ '2026-12-15 03:00:00+00'
    GROUP BY ALL)
SELECT s.base_month, s.user_id, s.session_contract_id, s.subscription_id, s.paid_sessions,
       k.base_month AS content_month, k.user_id AS content_user_id, k.content_contract_id, k.contents
FROM s FULL JOIN k ON s.base_month = k.base_month AND s.user_id = k.user_id
