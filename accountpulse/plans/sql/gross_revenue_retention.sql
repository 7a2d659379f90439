-- Per month with fee data twelve months earlier: that month's fee base and what the same companies keep of it
-- now, each company's current fee capped at its earlier fee (0 when it no longer pays), and their ratio.
WITH cm AS (SELECT company_id, CAST(date_trunc('month', base_payment_date) AS DATE) AS base_month,
                   sum(monthly_fixed_fee) AS fee
            FROM saas_fee_payments GROUP BY 1, 2),
months AS (SELECT DISTINCT base_month FROM cm),
e AS (SELECT cm.company_id, CAST(cm.base_month + INTERVAL 12 MONTH AS DATE) AS base_month, cm.fee AS base_fee
      FROM cm WHERE cm.fee IS NOT NULL),
j AS (SELECT e.base_month, e.base_fee, least(coalesce(n.fee, 0), e.base_fee) AS kept_fee FROM e
      LEFT JOIN cm n ON n.company_id = e.company_id AND n.base_month = e.base_month
      WHERE e.base_month IN (SELECT base_month FROM months))
SELECT base_month, CAST(sum(base_fee) AS DECIMAL(38,6)) AS base,
       CAST(coalesce(sum(kept_fee), 0) AS DECIMAL(38,6)) AS retained,
       CASE WHEN sum(base_fee) <> 0 THEN CAST(coalesce(sum(kept_fee), 0) AS DOUBLE) / CAST(sum(base_fee) AS DOUBLE) END
           AS grr
FROM j GROUP BY base_month
