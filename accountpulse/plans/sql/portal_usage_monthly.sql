-- uses: _ledger
-- Distinct external portal visitors per month and kept company, by scope and admin role; all actions.
alive AS (SELECT DISTINCT month, company_id FROM all_rows WHERE external AND (extra IS NULL OR path = 'fee_payment'))
SELECT month, company_id, company_name,
       count(DISTINCT CASE WHEN external THEN visitor END) AS zm_actions_qty_users,
       CAST(any_value((month, company_id) IN (FROM alive)) AS BIGINT) AS zm_actions_qty_company,
       count(DISTINCT CASE WHEN external AND scope = 'insights' THEN visitor END) AS zm_actions_qty_insights_users,
       count(DISTINCT CASE WHEN external AND scope = 'atlas' THEN visitor END) AS zm_actions_qty_atlas_users,
       count(DISTINCT CASE WHEN external AND scope = 'ibc' THEN visitor END) AS zm_actions_qty_ibc_users,
       count(DISTINCT CASE WHEN external AND scope = 'sessions' THEN visitor END) AS zm_actions_qty_sessions_users,
       count(DISTINCT CASE WHEN external AND scope = 'employee' THEN visitor END)
           AS zm_actions_qty_employee_management_users,
       count(DISTINCT CASE WHEN external AND role = 'admin' THEN visitor END) AS zm_actions_qty_admin_users,
       count(DISTINCT action_id) AS zm_actions_qty_actions
FROM rows WHERE path = 'portal'
GROUP BY month, company_id, company_name
