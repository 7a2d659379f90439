-- uses: _ledger _money
-- Recognised recurring fee per month and kept company of contracts active at month end.
SELECT month, company_id, company_name,
       CAST(sum(fixed_saas) AS DOUBLE) AS core_metrics_gmv_b2b_fixed_saas,
       CAST(sum(fixed_saas) AS DOUBLE) AS core_metrics_gmv_b2b_fixed
FROM sums WHERE path = 'b2b_saas'
GROUP BY month, company_id, company_name
