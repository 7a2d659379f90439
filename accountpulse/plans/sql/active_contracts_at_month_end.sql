-- Per window month and contract: running on the month's last local day.
WITH m AS (SELECT CAST(d AS DATE) AS month_start
           FROM generate_series(DATE '2025-07-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d))
SELECT strftime(m.month_start, '%Y-%m') AS month, k.id AS contract_id, k.company_id,
       coalesce(CAST(timezone('America/Sao_Paulo', k.contract_start) AS DATE) <= last_day(m.month_start)
                AND (k.contract_end IS NULL
                     OR CAST(timezone('America/Sao_Paulo', k.contract_end) AS DATE) > last_day(m.month_start)),
                false) AS active
FROM contracts k CROSS JOIN m
