-- Distinct (local date, user, action) of app actions and whether a journey start matches them.
WITH k AS (
    SELECT DISTINCT CAST(timezone('America/Sao_Paulo', base_date) AS DATE) AS local_date, user_id, action_id
    FROM app_actions WHERE source = 'journey' AND journey_start AND user_id IS NOT NULL AND action_id IS NOT NULL),
r AS (
    SELECT DISTINCT CAST(timezone('America/Sao_Paulo', base_date) AS DATE) AS local_date, user_id, action_id
    FROM app_actions WHERE user_id IS NOT NULL AND action_id IS NOT NULL)
SELECT r.local_date, r.user_id, r.action_id, k.action_id IS NOT NULL AS started
FROM r LEFT JOIN k ON r.local_date = k.local_date AND r.user_id = k.user_id AND r.action_id = k.action_id
