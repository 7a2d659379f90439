-- Contracts and months whose billed and recognised fees disagree, or that should not have been billed so.
WITH pay AS (SELECT date_trunc('month', base_payment_date) AS m, contract_id AS k, company_id, monthly_fixed_fee AS fee FROM saas_fee_payments),
rec AS (SELECT date_trunc('month', base_month) AS m, contract_id AS k, monthly_fixed_fee AS fee FROM saas_monthly_fees),
span AS (SELECT greatest((SELECT min(m) FROM pay), (SELECT min(m) FROM rec)) AS lo, least((SELECT max(m) FROM pay), (SELECT max(m) FROM rec)) AS hi),
keys AS (SELECT DISTINCT m, k FROM (SELECT m, k FROM pay UNION ALL SELECT m, k FROM rec), span WHERE m BETWEEN lo AND hi),
sums AS (
    SELECT keys.m, keys.k,
           (SELECT count(*) FROM pay WHERE pay.m = keys.m AND pay.k IS NOT DISTINCT FROM keys.k) AS payments,
           (SELECT count(*) FROM rec WHERE rec.m = keys.m AND rec.k IS NOT DISTINCT FROM keys.k) AS entries,
           coalesce((SELECT sum(fee) FROM pay WHERE pay.m = keys.m AND pay.k IS NOT DISTINCT FROM keys.k), 0) AS billed,
           coalesce((SELECT sum(fee) FROM rec WHERE rec.m = keys.m AND rec.k IS NOT DISTINCT FROM keys.k), 0) AS recognised,
           EXISTS (SELECT 1 FROM pay JOIN contracts c ON c.id = pay.k
                   WHERE pay.m = keys.m AND pay.k = keys.k AND (pay.company_id = c.company_id) IS NOT TRUE) AS foreign_payer
    FROM keys),
judged AS (
    SELECT s.k AS contract_id, CAST(s.m AS DATE) AS base_month, billed, recognised, billed - recognised AS gap,
           [x FOR x IN [CASE WHEN payments = 0 THEN 'unbilled' END, CASE WHEN entries = 0 THEN 'unrecognised' END,
                        CASE WHEN payments > 0 AND entries > 0 AND billed <> recognised THEN 'amount' END,
                        CASE WHEN payments > 1 THEN 'repeated' END, CASE WHEN c.id IS NULL THEN 'unknown_contract' END,
                        CASE WHEN c.id IS NOT NULL AND NOT coalesce(
                                 CAST(timezone('America/Sao_Paulo', contract_start) AS DATE) <= last_day(s.m)
                                 AND (contract_end IS NULL OR CAST(timezone('America/Sao_Paulo', contract_end) AS DATE) > last_day(s.m)), false)
                             THEN 'inactive' END,
                        CASE WHEN foreign_payer THEN 'other_company' END] IF x IS NOT NULL] AS issues
    FROM sums s LEFT JOIN contracts c ON c.id = s.k)
SELECT * FROM judged WHERE len(issues) > 0
