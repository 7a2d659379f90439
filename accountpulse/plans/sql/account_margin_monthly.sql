-- uses: _ledger _money
-- Contribution margin per month and kept company, from five fixed fees and variable revenue.
activity AS (
    SELECT month, company_id, company_name, sum(fixed_saas) AS fixed_saas,
           sum(sponsored + regular + employee + copart + distribution + partnership + lives + other + pack) AS variable,
           sum(sponsored + regular + employee + copart + pack) * -0.1125 AS deductions_sessions,
           sum(copart_price + employee) * -0.0205 AS transactions, sum(compensation) AS compensation
    FROM sums GROUP BY ALL),
fees AS (
    SELECT strftime(g.base_month, '%Y-%m') AS month, k.id AS company_id, k.name AS company_name,
           sum(amount) FILTER (component = 'eligible') AS eligible, sum(amount) FILTER (component = 'activation') AS activation,
           sum(amount) FILTER (component = 'member') AS member,
           sum(amount) FILTER (component = 'session_member') AS session_member
    FROM (SELECT DISTINCT * FROM gmv_b2b_fixed) g JOIN contracts c ON c.id = g.contract_id JOIN company k ON k.id = c.company_id
    WHERE k.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo')
      AND g.base_month BETWEEN DATE '2025-07-01' AND DATE '2026-12-31' GROUP BY ALL),
parts AS (
    SELECT month, company_id, company_name,
           CAST(coalesce(fixed_saas, 0) AS DOUBLE) AS fixed_saas, CAST(coalesce(eligible, 0) AS DOUBLE) AS eligible,
           CAST(coalesce(activation, 0) AS DOUBLE) AS activation, CAST(coalesce(member, 0) AS DOUBLE) AS member,
           CAST(coalesce(session_member, 0) AS DOUBLE) AS session_member, CAST(coalesce(variable, 0) AS DOUBLE) AS variable,
           CAST(coalesce(deductions_sessions, 0) AS DOUBLE) AS deductions_sessions,
           CAST(coalesce(transactions, 0) AS DOUBLE) AS transactions, CAST(coalesce(compensation, 0) AS DOUBLE) AS compensation
    FROM (SELECT * FROM activity FULL JOIN fees USING (month, company_id, company_name))),
totals AS (
    SELECT *, fixed_saas + eligible + activation + member + session_member AS fixed, fixed + variable AS gross,
           fixed * CAST(-0.0655 AS DOUBLE) AS deductions_saas,
           gross + deductions_saas + deductions_sessions + transactions - compensation AS margin
    FROM parts)
SELECT *, CASE WHEN gross <> 0 THEN margin / gross END AS margin_share FROM totals
