-- uses: _ledger _money
-- Gross revenue, professional compensation, deductions and card transaction costs per month and kept company.
SELECT month, company_id, company_name,
       CAST(sum(fixed_saas) + sum(sponsored + regular + employee + copart + distribution + partnership
                                  + lives + other + pack) AS DOUBLE) AS core_metrics_gross_revenue_b2b,
       CAST(sum(compensation) AS DOUBLE) AS sessions_sum_b2b_professional_compensation_value,
       CAST(CAST(sum(fixed_saas) AS DECIMAL(28,6)) * -0.0655 AS DOUBLE) AS sessions_deductions_saas,
       CAST(CAST(sum(sponsored + regular + employee + copart + pack) AS DECIMAL(28,6)) * -0.1125 AS DOUBLE)
           AS sessions_deductions_sessions,
       CAST(CAST(sum(copart_price + employee) AS DECIMAL(28,6)) * -0.0205 AS DOUBLE) AS sessions_transactions
FROM sums
GROUP BY month, company_id, company_name
