-- Shared step: one value per session event, charge and fee row, per measure.
money AS (
    SELECT month, company_id, company_name, path, row_id,
           max(CASE WHEN paid AND session_type = 'Corporate Sponsored' THEN price END) AS sponsored,
           max(CASE WHEN paid AND session_type = 'Corporate Regular' THEN charge_value END) AS regular,
           max(CASE WHEN paid AND session_type = 'Corporate Employee' THEN price END) AS employee,
           max(CASE WHEN paid AND session_type = 'Corporate Coparticipation' THEN b2b_paid_value END) AS copart,
           max(CASE WHEN paid AND session_type = 'Distribution' THEN charge_value END) AS distribution,
           max(CASE WHEN paid AND session_type = 'Partnership' THEN price END) AS partnership,
           max(CASE WHEN path = 'business_charge' AND charge_type = 'live' THEN amount END) AS lives,
           max(CASE WHEN path = 'business_charge' AND charge_type = 'other' THEN amount END) AS other,
           max(CASE WHEN path = 'business_charge' AND charge_type LIKE 'session_pack'
                    AND contract_type IN ('direct', 'coparticipation') THEN amount END) AS pack,
           max(CASE WHEN path = 'b2b_saas'
                    AND CAST(timezone('America/Sao_Paulo', contract_start) AS DATE) <= last_day(date)
                    AND (contract_end IS NULL
                         OR CAST(timezone('America/Sao_Paulo', contract_end) AS DATE) > last_day(date))
                    THEN amount END) AS fixed_saas,
           max(CASE WHEN paid AND b2_type = 'B2B' THEN compensation END) AS compensation,
           max(CASE WHEN paid AND session_type = 'Corporate Coparticipation' THEN price END) AS copart_price
    FROM rows WHERE path IN ('sessions', 'business_charge', 'b2b_saas') AND row_id IS NOT NULL
    GROUP BY month, company_id, company_name, path, row_id
),
sums AS (
    SELECT month, company_id, company_name, path,
           CAST(coalesce(sum(sponsored), 0) AS DECIMAL(28,6)) AS sponsored,
           CAST(coalesce(sum(regular), 0) AS DECIMAL(28,6)) AS regular,
           CAST(coalesce(sum(employee), 0) AS DECIMAL(28,6)) AS employee,
           CAST(coalesce(sum(copart), 0) AS DECIMAL(28,6)) AS copart,
           CAST(coalesce(sum(distribution), 0) AS DECIMAL(28,6)) AS distribution,
           CAST(coalesce(sum(partnership), 0) AS DECIMAL(28,6)) AS partnership,
           CAST(coalesce(sum(lives), 0) AS DECIMAL(28,6)) AS lives,
           CAST(coalesce(sum(other), 0) AS DECIMAL(28,6)) AS other,
           CAST(coalesce(sum(pack), 0) AS DECIMAL(28,6)) AS pack,
           CAST(coalesce(sum(fixed_saas), 0) AS DECIMAL(28,6)) AS fixed_saas,
           CAST(coalesce(sum(compensation), 0) AS DECIMAL(28,6)) AS compensation,
           CAST(coalesce(sum(copart_price), 0) AS DECIMAL(28,6)) AS copart_price
    FROM money GROUP BY month, company_id, company_name, path
)
