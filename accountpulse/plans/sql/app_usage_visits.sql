-- Each user's app actions split into visits by gaps of more than 30 minutes.
WITH r AS (SELECT user_id, action_id, base_date, source FROM app_actions WHERE user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY _synced_at DESC, base_date DESC, user_id DESC,
                                      source DESC) = 1),
g AS (SELECT *, CASE WHEN lag(base_date) OVER w IS NULL
                       OR epoch_us(base_date) - epoch_us(lag(base_date) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY base_date, action_id, source)),
v AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY base_date, action_id, source
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT user_id, min(base_date) AS visit_start, max(base_date) AS visit_end, count(*) AS actions,
       count(DISTINCT source) AS sources
FROM v GROUP BY user_id, visit
