-- uses: _ledger
-- Distinct corporate users per month and kept company by kind of engagement.
SELECT month, company_id, company_name,
       count(DISTINCT CASE WHEN corp AND is_client THEN user_id END) AS clients_qty_b2b_users,
       count(DISTINCT CASE WHEN corp AND is_client AND paid THEN user_id END) AS clients_qty_b2b_session_users,
       count(DISTINCT CASE WHEN corp AND is_client AND played AND contract_id IS NOT NULL THEN user_id END)
           AS clients_qty_b2b_content_users,
       count(DISTINCT CASE WHEN corp AND mood THEN user_id END) AS clients_qty_b2b_mood_tracker_users,
       count(DISTINCT CASE WHEN engaged AND is_client THEN user_id END) AS clients_qty_b2b_engaged_users
FROM rows WHERE path NOT IN ('portal', 'business_charge', 'b2b_saas')
GROUP BY month, company_id, company_name
