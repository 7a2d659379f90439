-- uses: _ledger _money
-- All 48 report columns per (month, kept company) over every fact path of the window.
counts AS (
    SELECT month, company_id, company_name,
           count(DISTINCT CASE WHEN eligible THEN validation_code END) AS validation_code_qty_b2b_eligible,
           count(DISTINCT CASE WHEN corp AND is_client THEN user_id END) AS clients_qty_b2b_users,
           count(DISTINCT CASE WHEN corp AND is_client AND paid THEN user_id END) AS clients_qty_b2b_session_users,
           count(DISTINCT CASE WHEN corp AND is_client AND played AND contract_id IS NOT NULL THEN user_id END)
               AS clients_qty_b2b_content_users,
           count(DISTINCT CASE WHEN corp AND mood THEN user_id END) AS clients_qty_b2b_mood_tracker_users,
           count(DISTINCT CASE WHEN engaged AND is_client THEN user_id END) AS clients_qty_b2b_engaged_users,
           count(DISTINCT CASE WHEN paid AND b2_type = 'B2B' THEN row_id END) AS sessions_qty_b2b_paid_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Corporate Sponsored' THEN row_id END)
               AS sessions_qty_b2b_sponsored_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Corporate Regular' THEN row_id END)
               AS sessions_qty_b2b_regular_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Corporate Employee' THEN row_id END)
               AS sessions_qty_b2b_employee_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Corporate Coparticipation' THEN row_id END)
               AS sessions_qty_b2b_coparticipation_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Distribution' THEN row_id END)
               AS sessions_qty_b2b_distribution_sessions,
           count(DISTINCT CASE WHEN paid AND session_type = 'Partnership' THEN row_id END)
               AS sessions_qty_b2b_partnership_sessions,
           count(DISTINCT CASE WHEN path = 'content' AND interaction = 'open' THEN content_id END)
               AS content_qty_unique_opened_content,
           count(DISTINCT CASE WHEN path = 'mood_tracker' THEN action_id END) AS mood_tracker_qty_moods_tracked,
           count(DISTINCT CASE WHEN path = 'portal' AND external THEN visitor END) AS zm_actions_qty_users,
           count(DISTINCT CASE WHEN external THEN company_id END) AS zm_actions_qty_company,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND scope = 'insights' THEN visitor END)
               AS zm_actions_qty_insights_users,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND scope = 'atlas' THEN visitor END)
               AS zm_actions_qty_atlas_users,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND scope = 'ibc' THEN visitor END)
               AS zm_actions_qty_ibc_users,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND scope = 'sessions' THEN visitor END)
               AS zm_actions_qty_sessions_users,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND scope = 'employee' THEN visitor END)
               AS zm_actions_qty_employee_management_users,
           count(DISTINCT CASE WHEN path = 'portal' AND external AND role = 'admin' THEN visitor END)
               AS zm_actions_qty_admin_users,
           count(DISTINCT CASE WHEN path = 'portal' THEN action_id END) AS zm_actions_qty_actions,
           count(DISTINCT CASE WHEN standard THEN validation_code END)
               AS validation_code_qty_b2b_eligible_users_corporate_standard,
           count(DISTINCT CASE WHEN paid AND standard THEN row_id END)
               AS sessions_qty_sessions_by_corporate_standard_users
    FROM all_rows GROUP BY month, company_id, company_name
),
money_total AS (
    SELECT month, company_id, company_name,
           sum(sponsored) AS sponsored, sum(regular) AS regular, sum(employee) AS employee, sum(copart) AS copart,
           sum(distribution) AS distribution, sum(partnership) AS partnership, sum(lives) AS lives,
           sum(other) AS other, sum(pack) AS pack, sum(fixed_saas) AS fixed_saas,
           sum(compensation) AS compensation, sum(copart_price) AS copart_price
    FROM sums GROUP BY month, company_id, company_name
),
component AS (
    SELECT month, company_id, company_name, CAST(sum(amount) AS DECIMAL(28,6)) AS other_fixed,
           CAST(sum(amount) FILTER (component = 'eligible') AS DECIMAL(28,6)) AS eligible_fee,
           CAST(sum(amount) FILTER (component = 'activation') AS DECIMAL(28,6)) AS activation_fee
    FROM (SELECT DISTINCT month, company_id, company_name, row_id, component, amount FROM all_rows
          WHERE component IN ('eligible', 'activation', 'member', 'session_member'))
    GROUP BY month, company_id, company_name
),
joined AS (
    SELECT c.*, coalesce(m.sponsored, 0) AS sponsored, coalesce(m.regular, 0) AS regular,
           coalesce(m.employee, 0) AS employee, coalesce(m.copart, 0) AS copart,
           coalesce(m.distribution, 0) AS distribution, coalesce(m.partnership, 0) AS partnership,
           coalesce(m.lives, 0) AS lives, coalesce(m.other, 0) AS other, coalesce(m.pack, 0) AS pack,
           coalesce(m.fixed_saas, 0) AS fixed_saas, coalesce(m.compensation, 0) AS compensation,
           coalesce(m.copart_price, 0) AS copart_price, coalesce(f.eligible_fee, 0) AS eligible_fee,
           coalesce(f.activation_fee, 0) AS activation_fee, coalesce(m.fixed_saas, 0) + coalesce(f.other_fixed, 0) AS fixed
    FROM counts c LEFT JOIN money_total m
      ON c.month = m.month AND c.company_id = m.company_id AND c.company_name = m.company_name
    LEFT JOIN component f ON c.month = f.month AND c.company_id = f.company_id AND c.company_name = f.company_name
)
SELECT month AS core_metrics_base_month, company_id, company_name,
       validation_code_qty_b2b_eligible, clients_qty_b2b_users, clients_qty_b2b_session_users,
       clients_qty_b2b_content_users, clients_qty_b2b_mood_tracker_users, clients_qty_b2b_engaged_users,
       sessions_qty_b2b_paid_sessions, sessions_qty_b2b_sponsored_sessions, sessions_qty_b2b_regular_sessions,
       sessions_qty_b2b_employee_sessions, sessions_qty_b2b_coparticipation_sessions,
       sessions_qty_b2b_distribution_sessions, sessions_qty_b2b_partnership_sessions,
       content_qty_unique_opened_content, mood_tracker_qty_moods_tracked, zm_actions_qty_users,
       zm_actions_qty_company, zm_actions_qty_insights_users, zm_actions_qty_atlas_users, zm_actions_qty_ibc_users,
       zm_actions_qty_sessions_users, zm_actions_qty_employee_management_users, zm_actions_qty_admin_users,
       zm_actions_qty_actions,
       CAST(fixed + sponsored + regular + employee + copart + distribution + partnership + lives + other + pack
            AS DOUBLE) AS core_metrics_gross_revenue_b2b,
       CAST(sponsored + regular + employee + copart + distribution + partnership + lives + other + pack AS DOUBLE)
           AS core_metrics_gmv_b2b_variable,
       CAST(sponsored AS DOUBLE) AS core_metrics_gmv_b2b_sponsored_sessions,
       CAST(regular AS DOUBLE) AS core_metrics_gmv_b2b_regular_sessions,
       CAST(employee AS DOUBLE) AS core_metrics_gmv_b2b_employee_sessions,
       CAST(copart AS DOUBLE) AS core_metrics_gmv_b2b_coparticipation_sessions,
       CAST(distribution AS DOUBLE) AS core_metrics_gmv_b2b_variable_distribution_sessions,
       CAST(partnership AS DOUBLE) AS core_metrics_gmv_b2b_partnership_sessions,
       CAST(lives AS DOUBLE) AS core_metrics_gmv_b2b_lives,
       CAST(other AS DOUBLE) AS core_metrics_gmv_b2b_other,
       CAST(pack AS DOUBLE) AS core_metrics_gmv_b2b_variable_pack,
       CAST(fixed AS DOUBLE) AS core_metrics_gmv_b2b_fixed,
       CAST(fixed_saas AS DOUBLE) AS core_metrics_gmv_b2b_fixed_saas,
       CAST(eligible_fee AS DOUBLE) AS core_metrics_gmv_b2b_fixed_eligible,
       CAST(activation_fee AS DOUBLE) AS core_metrics_gmv_b2b_fixed_activation,
       CAST(compensation AS DOUBLE) AS sessions_sum_b2b_professional_compensation_value,
       CAST(CAST(fixed AS DECIMAL(28,6)) * -0.0655 AS DOUBLE) AS sessions_deductions_saas,
       CAST(CAST(sponsored + regular + employee + copart + pack AS DECIMAL(28,6)) * -0.1125 AS DOUBLE)
           AS sessions_deductions_sessions,
       CAST(CAST(copart_price + employee AS DECIMAL(28,6)) * -0.0205 AS DOUBLE) AS sessions_transactions,
       validation_code_qty_b2b_eligible_users_corporate_standard,
       sessions_qty_sessions_by_corporate_standard_users
FROM joined
