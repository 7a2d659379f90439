-- Session money per month and kept company, each event counted once.
WITH s AS (
    SELECT s.event_id, strftime(CAST(timezone('America/Sao_Paulo', s.day) AS DATE), '%Y-%m') AS month,
           kept.id AS company_id, kept.name AS company_name,
           s.price, s.charge_value, s.professionalCompensation AS pc
    FROM sessions s LEFT JOIN contracts k ON s.contract_id = k.id
    JOIN company kept ON kept.id = coalesce(k.company_id, TRY_CAST(s.company_id AS BIGINT))
    WHERE kept.name IS NOT NULL AND kept.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo')
      AND s.event_id IS NOT NULL
      AND CAST(timezone('America/Sao_Paulo', s.day) AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-12-31'),
e AS (SELECT month, company_id, company_name, event_id, max(price) AS p, max(charge_value) AS cv, max(pc) AS pc
      FROM s GROUP BY ALL)
SELECT month, company_id, company_name, round(CAST(coalesce(sum(p), 0) AS DOUBLE), 6) AS price_sum,
       round(CAST(coalesce(sum(cv), 0) AS DOUBLE), 6) AS charge_value_sum,
       round(CAST(coalesce(sum(pc), 0) AS DOUBLE), 6) AS compensation_sum
FROM e GROUP BY month, company_id, company_name
