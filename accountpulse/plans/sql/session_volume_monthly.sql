-- uses: _ledger
-- Distinct paid sessions per month and kept company, B2B, by type and by standard users.
SELECT month, company_id, company_name,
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
       count(DISTINCT CASE WHEN paid AND standard THEN row_id END) AS sessions_qty_sessions_by_corporate_standard_users
FROM rows WHERE path = 'sessions'
GROUP BY month, company_id, company_name
