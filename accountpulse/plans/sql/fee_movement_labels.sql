-- Per company and month: New Company / Expansion / Reduction, cohort month and months since it.
WITH m AS (SELECT CAST(date_trunc('month', base_payment_date) AS DATE) AS base_month, company_id, company_name,
                  CAST(sum(monthly_fixed_fee) AS DECIMAL(28,6)) AS fee
           FROM saas_fee_payments GROUP BY 1, 2, 3),
p AS (SELECT *, CAST(fee - coalesce(lag(fee) OVER (
                    PARTITION BY company_id ORDER BY base_month, company_name NULLS FIRST), 0) AS DECIMAL(28,6))
                    AS diff_company_level,
             dense_rank() OVER (PARTITION BY company_name ORDER BY base_month) AS r,
             min(base_month) OVER (PARTITION BY company_id) AS cohort_date FROM m)
SELECT base_month, company_id, company_name, diff_company_level,
       CASE WHEN r = 1 THEN 'New Company' WHEN diff_company_level > 0.1 THEN 'Expansion'
            WHEN diff_company_level < -0.1 THEN 'Reduction' END AS saas_variation,
       cohort_date, CAST(date_diff('month', cohort_date, base_month) AS INTEGER) AS m_duration
FROM p
