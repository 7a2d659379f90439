-- Billed months followed by three months without a bill (when three later months exist in the data).
WITH m AS (SELECT company_id, CAST(date_trunc('month', base_payment_date) AS DATE) AS churn_month,
                  CAST(sum(monthly_fixed_fee) AS DECIMAL(28,6)) AS last_fee
           FROM saas_fee_payments GROUP BY 1, 2),
n AS (SELECT *, lead(churn_month) OVER (PARTITION BY company_id ORDER BY churn_month) AS nxt FROM m),
latest AS (SELECT max(churn_month) AS mx FROM m)
SELECT company_id, churn_month, last_fee, nxt IS NOT NULL AS returned
FROM n, latest
WHERE (nxt IS NULL OR nxt > churn_month + INTERVAL 3 MONTH) AND churn_month + INTERVAL 3 MONTH <= mx
