-- Distinct external visitors and distinct actions per organisation and local day with external use.
SELECT organization_id, CAST(timezone('America/Sao_Paulo', base_date) AS DATE) AS local_date,
       count(DISTINCT CASE WHEN NOT coalesce(contains(lower(email), 'staffdesk'), false)
                           THEN coalesce(user_id, user_pseudo_id) END) AS visitors,
       count(DISTINCT action_id) AS actions
FROM portal_actions
GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN NOT coalesce(contains(lower(email), 'staffdesk'), false)
                           THEN coalesce(user_id, user_pseudo_id) END) > 0
