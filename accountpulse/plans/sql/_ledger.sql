-- Shared steps: the activity ledger of the window (as_of 2026-12-15, local zone
-- America/Sao_Paulo, July 2025 to December 2026) and its attribution to kept accounts. Rows
-- marked extra are facts that the ledger leaves out and only the report and some checks read.
tax AS (
    SELECT DISTINCT event_id, profileId AS tax_user
    FROM session_taxonomy WHERE profileId IS NOT NULL AND event_id IS NOT NULL
),
ses AS (
    SELECT * FROM sessions
    WHERE CAST(timezone('America/Sao_Paulo', day) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
),
ses_users AS (
    SELECT ses.*, profileId AS user_id FROM ses WHERE profileId IS NOT NULL
    UNION ALL
    SELECT ses.*, tax.tax_user AS user_id FROM ses LEFT JOIN tax ON ses.event_id = tax.event_id
    WHERE ses.profileId IS NULL
),
jkeys AS (
    SELECT DISTINCT CAST(timezone('America/Sao_Paulo', base_date) AS DATE) AS date, user_id, action_id
    FROM app_actions
    WHERE source = 'journey' AND journey_start AND user_id IS NOT NULL AND action_id IS NOT NULL
),
app AS (
    SELECT a.*, CAST(timezone('America/Sao_Paulo', a.base_date) AS DATE) AS ldate FROM app_actions a
    WHERE CAST(timezone('America/Sao_Paulo', a.base_date) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
),
facts AS (
    SELECT 'sessions' AS path, CAST(timezone('America/Sao_Paulo', day) AS DATE) AS date, event_id AS row_id,
           user_id, contract_id, subscription_planId AS plan_id, subscription_subscriptionId AS subscription_id,
           subscription_validationCode AS validation_code, CAST(NULL AS VARCHAR) AS action_id,
           TRY_CAST(company_id AS BIGINT) AS company_ref, day AS ts, status, session_type, b2_type, price,
           charge_value, b2b_paid_value, professionalCompensation AS compensation
    FROM ses_users
    UNION ALL BY NAME
    SELECT app.source AS path, app.ldate AS date, app.action_id AS row_id, app.user_id, contract_id, plan_id,
           subscription_id, validation_code, app.action_id, CAST(NULL AS BIGINT) AS company_ref,
           base_date AS ts, content_id, subscope, items, interaction, professional_id,
           (jkeys.action_id IS NOT NULL) AS journey_started
    FROM app LEFT JOIN jkeys ON app.ldate = jkeys.date AND app.user_id = jkeys.user_id
                             AND app.action_id = jkeys.action_id
    UNION ALL BY NAME
    SELECT 'daily_subscriptions' AS path, base_date AS date, id AS row_id, profile_id AS user_id, contract_id,
           plan_id, id AS subscription_id, validation_code, CAST(NULL AS BIGINT) AS company_ref,
           status AS sub_status
    FROM daily_subscriptions WHERE base_date BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT 'portal' AS path, CAST(timezone('America/Sao_Paulo', base_date) AS DATE) AS date, action_id AS row_id,
           user_id, action_id, organization_id AS company_ref, base_date AS ts,
           coalesce(user_id, user_pseudo_id) AS visitor, email, scope, role
    FROM portal_actions
    WHERE CAST(timezone('America/Sao_Paulo', base_date) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT 'business_charge' AS path, CAST(timezone('America/Sao_Paulo', charge_date) AS DATE) AS date,
           CAST(id AS VARCHAR) AS row_id, contract_id, company_id AS company_ref, charge_date AS ts, charge_type,
           value AS amount
    FROM business_charges
    WHERE CAST(timezone('America/Sao_Paulo', charge_date) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT 'b2b_saas' AS path, base_month AS date, uuid AS row_id, contract_id, CAST(NULL AS BIGINT) AS company_ref,
           monthly_fixed_fee AS amount
    FROM saas_monthly_fees WHERE base_month BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT true AS extra, 'access_code' AS path, base_date AS date, code AS row_id, contract_id, plan_id,
           code AS validation_code, active AS code_active
    FROM daily_validation_code WHERE base_date BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT true AS extra, event_type AS path, CAST(timezone('America/Sao_Paulo', day) AS DATE) AS date, event_id AS row_id,
           profile_id AS user_id, contract_id, plan_id, subscription_id, validation_code
    FROM platform_events
    WHERE event_type IN ('rating', 'typeform', 'wellbeing')
      AND CAST(timezone('America/Sao_Paulo', day) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT true AS extra, 'b2b_fixed' AS path, base_month AS date, uuid AS row_id, contract_id, component, amount
    FROM gmv_b2b_fixed WHERE base_month BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
    UNION ALL BY NAME
    SELECT true AS extra, 'fee_payment' AS path, base_payment_date AS date, contract_id
    FROM saas_fee_payments WHERE base_payment_date BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'
),
ledger AS (SELECT * FROM facts WHERE extra IS NULL),
kept AS (
    SELECT id, name FROM company
    WHERE name IS NOT NULL AND name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo')
),
attributed AS (
    SELECT l.*, kept.id AS company_id, kept.name AS company_name, k.contract_type, k.contract_start,
           k.contract_end, p.type AS plan_type, p.active AS plan_active, p.eligible_category
    FROM facts l
    LEFT JOIN contracts k ON l.contract_id = k.id
    JOIN kept ON kept.id = coalesce(k.company_id, l.company_ref)
    LEFT JOIN plans p ON l.plan_id = p.id
),
flagged AS (
    SELECT *, strftime(date, '%Y-%m') AS month,
           coalesce(plan_type = 'corporate_subscription'
                    AND (sub_status = 'active' OR (sub_status IS NULL AND subscription_id IS NOT NULL)), false) AS corp,
           coalesce(path = 'sessions' AND status = 'paid' AND row_id IS NOT NULL
                    AND ts < TIMESTAMPTZ '2026-12-15 03:00:00+00', false) AS paid,
           coalesce(path = 'content' AND subscope = 'player' AND interaction = 'open' AND content_id IS NOT NULL
                    AND user_id IS NOT NULL, false) AS played,
           coalesce(path = 'chat' AND subscope = 'talk' AND items = 'professional' AND interaction = 'open'
                    AND professional_id IS NOT NULL, false) AS chatted,
           coalesce(path = 'mood_tracker' AND user_id IS NOT NULL, false) AS mood,
           NOT coalesce(contains(lower(email), 'staffdesk'), false) AS external
    FROM attributed
),
all_rows AS (
    SELECT *, (corp OR coalesce(code_active, false)) AND coalesce(plan_active, false) AS eligible,
           (corp OR coalesce(code_active, false)) AND coalesce(plan_active, false) AND coalesce(contract_type IN ('direct', 'coparticipation'), false)
                AND coalesce(eligible_category = 'standard', false) AS standard,
           corp AND (paid OR mood OR played OR coalesce(journey_started, false) OR chatted
                     OR (path IN ('rating', 'typeform', 'wellbeing') AND user_id IS NOT NULL)) AS engaged,
           EXISTS (SELECT 1 FROM profiles pr WHERE pr._id = flagged.user_id) AS is_client
    FROM flagged
),
rows AS (SELECT * FROM all_rows WHERE extra IS NULL)
