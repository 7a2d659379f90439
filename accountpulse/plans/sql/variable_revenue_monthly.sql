-- uses: _ledger _money
-- Variable B2B revenue per month and kept company: paid sessions by type and business charges by kind.
SELECT month, company_id, company_name,
       CAST(sum(sponsored) AS DOUBLE) AS core_metrics_gmv_b2b_sponsored_sessions,
       CAST(sum(regular) AS DOUBLE) AS core_metrics_gmv_b2b_regular_sessions,
       CAST(sum(employee) AS DOUBLE) AS core_metrics_gmv_b2b_employee_sessions,
       CAST(sum(copart) AS DOUBLE) AS core_metrics_gmv_b2b_coparticipation_sessions,
       CAST(sum(distribution) AS DOUBLE) AS core_metrics_gmv_b2b_variable_distribution_sessions,
       CAST(sum(partnership) AS DOUBLE) AS core_metrics_gmv_b2b_partnership_sessions,
       CAST(sum(lives) AS DOUBLE) AS core_metrics_gmv_b2b_lives,
       CAST(sum(other) AS DOUBLE) AS core_metrics_gmv_b2b_other,
       CAST(sum(pack) AS DOUBLE) AS core_metrics_gmv_b2b_variable_pack,
       CAST(sum(sponsored + regular + employee + copart + distribution + partnership + lives + other + pack)
            AS DOUBLE) AS core_metrics_gmv_b2b_variable
FROM sums WHERE path IN ('sessions', 'business_charge')
GROUP BY month, company_id, company_name
