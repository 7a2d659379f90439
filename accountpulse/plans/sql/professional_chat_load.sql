-- Per professional and local month: distinct users who opened a chat, and chats.
SELECT professional_id, strftime(CAST(timezone('America/Sao_Paulo', base_date) AS DATE), '%Y-%m') AS month,
       count(DISTINCT user_id) AS users, count(DISTINCT action_id) AS chats
FROM app_actions
WHERE source = 'chat' AND subscope = 'talk' AND items = 'professional' AND interaction = 'open'
  AND professional_id IS NOT NULL
GROUP BY 1, 2
