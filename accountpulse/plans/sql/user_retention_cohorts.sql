-- Users by first active local month and how many of them are active k months later.
WITH a AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('America/Sao_Paulo', base_date) AS DATE)) AS DATE) AS month
    FROM app_actions WHERE user_id IS NOT NULL
    UNION
    SELECT DISTINCT profileId, CAST(date_trunc('month', CAST(timezone('America/Sao_Paulo', day) AS DATE)) AS DATE)
    FROM sessions WHERE status = 'paid' AND profileId IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS k, s.cohort_size,
       count(*) AS active_users
FROM a JOIN c USING (user_id) JOIN s USING (cohort)
GROUP BY c.cohort, k, s.cohort_size
