-- Paid B2B sessions per month and company: as known when the month closed, and as known now.
WITH months AS (SELECT CAST(unnest(generate_series(
                    (SELECT date_trunc('month', timezone('America/Sao_Paulo', min(day))) FROM sessions),
                    TIMESTAMP '2026-11-01', INTERVAL 1 MONTH)) AS DATE) AS first),
closes AS (SELECT first, timezone('America/Sao_Paulo', CAST(first + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)) AS closed_at FROM months),
states AS (
    SELECT 'closed' AS known, first, s.* FROM closes JOIN sessions s ON s._synced_at < closes.closed_at
    QUALIFY row_number() OVER (PARTITION BY first, event_id ORDER BY _synced_at DESC, s.day DESC, status DESC, b2_type DESC,
                               session_type DESC, company_id DESC, contract_id DESC, price DESC, charge_value DESC, b2b_paid_value DESC) = 1
    UNION ALL
    SELECT 'current' AS known, CAST(date_trunc('month', timezone('America/Sao_Paulo', s.day)) AS DATE) AS first, s.* FROM sessions s
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _synced_at DESC, s.day DESC, status DESC, b2_type DESC,
                               session_type DESC, company_id DESC, contract_id DESC, price DESC, charge_value DESC, b2b_paid_value DESC) = 1),
counted AS (
    SELECT strftime(first, '%Y-%m') AS month, k.id AS company_id, k.name AS company_name, known,
           coalesce(CASE WHEN session_type IN ('Corporate Sponsored', 'Corporate Employee', 'Partnership') THEN price
                         WHEN session_type IN ('Corporate Regular', 'Distribution') THEN charge_value
                         WHEN session_type = 'Corporate Coparticipation' THEN b2b_paid_value END, 0) AS revenue
    FROM states s LEFT JOIN contracts c ON c.id = s.contract_id
    JOIN company k ON k.id = coalesce(c.company_id, TRY_CAST(s.company_id AS BIGINT))
    WHERE status = 'paid' AND b2_type = 'B2B' AND first <= DATE '2026-11-01'
      AND first = CAST(date_trunc('month', timezone('America/Sao_Paulo', s.day)) AS DATE)
      AND k.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo'))
SELECT month, company_id, company_name, count(*) FILTER (known = 'closed') AS closed_sessions,
       count(*) FILTER (known = 'current') AS current_sessions, current_sessions - closed_sessions AS sessions_change,
       CAST(coalesce(sum(revenue) FILTER (known = 'closed'), 0) AS DOUBLE) AS closed_revenue,
       CAST(coalesce(sum(revenue) FILTER (known = 'current'), 0) AS DOUBLE) AS current_revenue,
       current_revenue - closed_revenue AS revenue_change
FROM counted GROUP BY ALL
