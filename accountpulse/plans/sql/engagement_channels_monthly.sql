-- uses: _ledger
-- Engaged corporate users per month, kept company and channel, and those whom one channel alone reaches.
hits AS (
    SELECT month, company_id, company_name, user_id, unnest([
        CASE WHEN paid THEN 'session' END, CASE WHEN mood THEN 'mood' END, CASE WHEN played THEN 'content' END,
        CASE WHEN journey_started THEN 'journey' END, CASE WHEN chatted THEN 'chat' END,
        CASE WHEN path = 'rating' THEN 'rating' END, CASE WHEN path IN ('typeform', 'wellbeing') THEN 'form' END]) AS channel
    FROM all_rows WHERE corp AND is_client),
reached AS (SELECT DISTINCT * FROM hits WHERE channel IS NOT NULL),
breadth AS (SELECT month, company_id, company_name, user_id, count(*) AS channels FROM reached GROUP BY ALL),
listed AS (
    SELECT month, company_id, company_name, channel, channels
    FROM reached JOIN breadth USING (month, company_id, company_name, user_id)
    UNION ALL SELECT month, company_id, company_name, 'any', channels FROM breadth)
SELECT month, company_id, company_name, channel, count(*) AS users, count(*) FILTER (channels = 1) AS only_users
FROM listed GROUP BY ALL
