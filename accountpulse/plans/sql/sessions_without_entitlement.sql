-- Paid B2B sessions held while the contract was not in force or the subscription not active.
WITH latest AS (
    SELECT *, CAST(timezone('America/Sao_Paulo', day) AS DATE) AS local_date FROM sessions
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _synced_at DESC, day DESC, status DESC NULLS LAST) = 1),
held AS (
    SELECT l.*, co.id AS company, k.id IS NOT NULL AND NOT coalesce(
               CAST(timezone('America/Sao_Paulo', contract_start) AS DATE) <= local_date
               AND (contract_end IS NULL OR CAST(timezone('America/Sao_Paulo', contract_end) AS DATE) > local_date), false) AS contract_lapsed,
           (SELECT max(base_date) FROM daily_subscriptions d
            WHERE d.id = l.subscription_subscriptionId AND base_date <= l.local_date) AS snapshot_date
    FROM latest l LEFT JOIN contracts k ON k.id = l.contract_id JOIN company co ON co.id = coalesce(k.company_id, TRY_CAST(l.company_id AS BIGINT))
    WHERE status = 'paid' AND b2_type = 'B2B' AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00'
      AND co.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo')),
judged AS (
    SELECT event_id, local_date, company AS company_id, contract_id, contract_lapsed,
           snapshot_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM daily_subscriptions d WHERE d.id = held.subscription_subscriptionId
               AND d.base_date = held.snapshot_date AND d.status = 'active') AS subscription_lapsed,
           snapshot_date, professionalCompensation AS compensation
    FROM held)
SELECT * FROM judged WHERE contract_lapsed OR subscription_lapsed
