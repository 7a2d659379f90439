-- Credits granted, used and expired per plan and month, with the running balance valued at plan price.
WITH m AS (SELECT coalesce(plan_id, '') AS plan, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS base_month,
                  transaction_type AS kind, coalesce(value, 0) AS value
           FROM subscription_credit_transaction WHERE transaction_type IN ('granted', 'used', 'expired')),
grid AS (SELECT plan, CAST(unnest(generate_series(min(base_month), (SELECT max(base_month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS base_month
         FROM m GROUP BY plan),
s AS (SELECT plan, base_month, coalesce(sum(value) FILTER (kind = 'granted'), 0) AS granted,
             coalesce(sum(value) FILTER (kind = 'used'), 0) AS used, coalesce(sum(value) FILTER (kind = 'expired'), 0) AS expired
      FROM grid LEFT JOIN m USING (plan, base_month) GROUP BY ALL),
b AS (SELECT *, sum(granted - used - expired) OVER (PARTITION BY plan ORDER BY base_month) AS balance FROM s)
SELECT nullif(plan, '') AS plan_id, base_month, CAST(granted AS BIGINT) AS granted, CAST(used AS BIGINT) AS used,
       CAST(expired AS BIGINT) AS expired, CAST(balance AS BIGINT) AS balance,
       CAST(price AS DOUBLE) / nullif(credits, 0) AS credit_price,
       CAST(expired AS DOUBLE) * (CAST(price AS DOUBLE) / nullif(credits, 0)) AS expired_value,
       CAST(balance AS DOUBLE) * (CAST(price AS DOUBLE) / nullif(credits, 0)) AS balance_value
FROM b LEFT JOIN plans ON plans.id = plan
