-- uses: _ledger
-- Eligible access codes per month and kept company, those of standard contracts, and those used by the month's end.
uses AS (
    SELECT subscription_validationCode AS code, CAST(timezone('America/Sao_Paulo', day) AS DATE) AS date FROM sessions
    UNION ALL SELECT validation_code, CAST(timezone('America/Sao_Paulo', base_date) AS DATE) FROM app_actions),
first_use AS (SELECT code, min(date) AS first_use FROM uses WHERE code IS NOT NULL GROUP BY code),
counts AS (
    SELECT month, company_id, company_name, count(DISTINCT CASE WHEN eligible THEN validation_code END) AS eligible_codes,
           count(DISTINCT CASE WHEN standard THEN validation_code END) AS standard_codes,
           count(DISTINCT CASE WHEN eligible AND first_use <= last_day(date) THEN validation_code END) AS activated_codes
    FROM all_rows LEFT JOIN first_use ON first_use.code = validation_code
    WHERE path NOT IN ('portal', 'business_charge', 'b2b_saas', 'b2b_fixed', 'fee_payment', 'rating', 'typeform', 'wellbeing')
    GROUP BY ALL)
SELECT *, activated_codes / nullif(eligible_codes, 0) AS activation_rate FROM counts
