-- uses: _ledger
-- Engaged corporate users per eligible access code, per month and kept company.
e AS (SELECT month, company_id, company_name,
             count(DISTINCT CASE WHEN engaged AND is_client THEN user_id END) AS engaged_users,
             count(DISTINCT CASE WHEN eligible THEN validation_code END) AS eligible_codes
      FROM rows WHERE path NOT IN ('portal', 'business_charge', 'b2b_saas')
      GROUP BY month, company_id, company_name)
SELECT month, company_id, company_name, engaged_users, eligible_codes,
       CASE WHEN eligible_codes > 0 THEN CAST(engaged_users AS DOUBLE) / eligible_codes END AS engagement_rate
FROM e
