-- Fact references that match no dimension row, per table and column.
WITH refs AS (
    SELECT 'sessions' AS "table", 'contract_id' AS "column", contract_id AS v,
           contract_id IN (SELECT id FROM contracts) AS ok FROM sessions
    UNION ALL SELECT 'app_actions', 'contract_id', contract_id, contract_id IN (SELECT id FROM contracts) FROM app_actions
    UNION ALL SELECT 'daily_subscriptions', 'contract_id', contract_id, contract_id IN (SELECT id FROM contracts)
              FROM daily_subscriptions
    UNION ALL SELECT 'business_charges', 'contract_id', contract_id, contract_id IN (SELECT id FROM contracts)
              FROM business_charges
    UNION ALL SELECT 'saas_fee_payments', 'contract_id', contract_id, contract_id IN (SELECT id FROM contracts)
              FROM saas_fee_payments
    UNION ALL SELECT 'saas_monthly_fees', 'contract_id', contract_id, contract_id IN (SELECT id FROM contracts)
              FROM saas_monthly_fees
    UNION ALL SELECT 'sessions', 'subscription_planId', subscription_planId, subscription_planId IN (SELECT id FROM plans)
              FROM sessions
    UNION ALL SELECT 'app_actions', 'plan_id', plan_id, plan_id IN (SELECT id FROM plans) FROM app_actions
    UNION ALL SELECT 'daily_subscriptions', 'plan_id', plan_id, plan_id IN (SELECT id FROM plans) FROM daily_subscriptions
    UNION ALL SELECT 'sessions', 'profileId', profileId, profileId IN (SELECT _id FROM profiles) FROM sessions
    UNION ALL SELECT 'app_actions', 'user_id', user_id, user_id IN (SELECT _id FROM profiles) FROM app_actions
    UNION ALL SELECT 'daily_subscriptions', 'profile_id', profile_id, profile_id IN (SELECT _id FROM profiles)
              FROM daily_subscriptions
    UNION ALL SELECT 'contracts', 'company_id', CAST(company_id AS VARCHAR), company_id IN (SELECT id FROM company)
              FROM contracts
    UNION ALL SELECT 'business_charges', 'company_id', CAST(company_id AS VARCHAR), company_id IN (SELECT id FROM company)
              FROM business_charges)
SELECT "table", "column", count(v) AS non_null,
       count(CASE WHEN v IS NOT NULL AND NOT ok THEN 1 END) AS orphans,
       count(DISTINCT CASE WHEN v IS NOT NULL AND NOT ok THEN v END) AS distinct_orphans
FROM refs GROUP BY "table", "column"
