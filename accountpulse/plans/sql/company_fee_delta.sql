-- Fee per (month, company id, name), the previous observed month's fee of the company id, and the change.
WITH m AS (SELECT CAST(date_trunc('month', base_payment_date) AS DATE) AS base_month, company_id, company_name,
                  CAST(sum(monthly_fixed_fee) AS DECIMAL(28,6)) AS company_monthly_fixed_fee
           FROM saas_fee_payments GROUP BY 1, 2, 3),
p AS (SELECT *, CAST(coalesce(lag(company_monthly_fixed_fee) OVER (
                    PARTITION BY company_id ORDER BY base_month, company_name NULLS FIRST), 0) AS DECIMAL(28,6))
                    AS previous_company_monthly_fixed_fee FROM m)
SELECT base_month, company_id, company_name, company_monthly_fixed_fee, previous_company_monthly_fixed_fee,
       CAST(company_monthly_fixed_fee - previous_company_monthly_fixed_fee AS DECIMAL(28,6)) AS diff_company_level
FROM p
