-- Per local month and content: opens, distinct openers, completions and completion share.
WITH r AS (SELECT action_id, content_id, user_id, interaction,
                  strftime(CAST(timezone('America/Sao_Paulo', base_date) AS DATE), '%Y-%m') AS month
           FROM app_actions WHERE source = 'content' AND content_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY _synced_at DESC, base_date DESC, content_id DESC,
                                      user_id DESC NULLS LAST, interaction DESC NULLS LAST) = 1),
g AS (SELECT month, content_id, count(CASE WHEN interaction = 'open' THEN 1 END) AS opens,
             count(DISTINCT CASE WHEN interaction = 'open' THEN user_id END) AS openers,
             count(CASE WHEN interaction = 'complete' THEN 1 END) AS completes
      FROM r GROUP BY month, content_id)
SELECT month, content_id, opens, openers, completes,
       CASE WHEN opens > 0 THEN CAST(completes AS DOUBLE) / opens END AS completion_share
FROM g
