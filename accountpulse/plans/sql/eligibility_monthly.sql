-- uses: _ledger
-- Distinct eligible access codes per month and kept company over sessions, app actions and snapshots.
SELECT month, company_id, company_name,
       count(DISTINCT CASE WHEN eligible THEN validation_code END) AS validation_code_qty_b2b_eligible,
       count(DISTINCT CASE WHEN standard THEN validation_code END)
           AS validation_code_qty_b2b_eligible_users_corporate_standard
FROM rows WHERE path NOT IN ('portal', 'business_charge', 'b2b_saas')
GROUP BY month, company_id, company_name
