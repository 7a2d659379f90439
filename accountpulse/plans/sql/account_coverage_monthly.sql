-- uses: _ledger
-- Rows of each kind of source per month and kept company, repeats included.
seen AS (
    SELECT CAST(timezone('America/Sao_Paulo', day) AS DATE) AS date, contract_id, TRY_CAST(company_id AS BIGINT) AS own, 'use' AS kind
    FROM sessions
    UNION ALL SELECT CAST(timezone('America/Sao_Paulo', base_date) AS DATE), contract_id, NULL, 'use' FROM app_actions
    UNION ALL SELECT CAST(timezone('America/Sao_Paulo', day) AS DATE), contract_id, NULL, 'use' FROM platform_events
              WHERE event_type IN ('rating', 'typeform', 'wellbeing')
    UNION ALL SELECT CAST(timezone('America/Sao_Paulo', base_date) AS DATE), NULL, organization_id, 'portal' FROM portal_actions
    UNION ALL SELECT base_date, contract_id, NULL, 'access' FROM daily_subscriptions
    UNION ALL SELECT base_date, contract_id, NULL, 'access' FROM daily_validation_code
    UNION ALL SELECT base_payment_date, contract_id, NULL, 'payment' FROM saas_fee_payments
    UNION ALL SELECT base_month, contract_id, NULL, 'revenue' FROM saas_monthly_fees
    UNION ALL SELECT base_month, contract_id, NULL, 'revenue' FROM gmv_b2b_fixed
    UNION ALL SELECT CAST(timezone('America/Sao_Paulo', charge_date) AS DATE), contract_id, company_id, 'revenue' FROM business_charges)
SELECT strftime(date, '%Y-%m') AS month, kept.id AS company_id, kept.name AS company_name,
       count(*) FILTER (kind = 'use') AS use_rows, count(*) FILTER (kind = 'portal') AS portal_rows,
       count(*) FILTER (kind = 'access') AS access_rows, count(*) FILTER (kind = 'payment') AS payment_rows,
       count(*) FILTER (kind = 'revenue') AS revenue_rows, payment_rows > 0 AND use_rows = 0 AS billed_unused
FROM seen LEFT JOIN contracts k ON k.id = seen.contract_id JOIN kept ON kept.id = coalesce(k.company_id, seen.own)
WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-12-31' GROUP BY ALL
