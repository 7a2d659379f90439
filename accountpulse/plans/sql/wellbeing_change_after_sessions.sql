-- Wellbeing scores before and after each employee's first paid session, per company.
WITH latest AS (
    SELECT * FROM sessions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _synced_at DESC, day DESC, status DESC NULLS LAST) = 1),
held AS (
    SELECT l.*, coalesce(l.profileId, t.profileId) AS user_id
    FROM latest l LEFT JOIN (SELECT DISTINCT event_id, profileId FROM session_taxonomy WHERE profileId IS NOT NULL) t
      ON t.event_id = l.event_id AND l.profileId IS NULL
    WHERE status = 'paid' AND b2_type = 'B2B' AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00'),
starts AS (SELECT * FROM held WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day, event_id) = 1),
answers AS (
    SELECT profile_id, day, avg(score) AS score FROM platform_events
    WHERE event_type = 'wellbeing' AND profile_id IS NOT NULL AND score IS NOT NULL AND day < TIMESTAMPTZ '2026-12-15 03:00:00+00' GROUP BY ALL),
users AS (
    SELECT s.user_id, co.id AS company_id, co.name AS company_name,
           (SELECT arg_max(score, a.day) FROM answers a WHERE a.profile_id = s.user_id AND a.day < s.day) AS before,
           (SELECT arg_max(score, a.day) FROM answers a WHERE a.profile_id = s.user_id AND a.day > s.day) AS after
    FROM starts s LEFT JOIN contracts k ON k.id = s.contract_id JOIN company co ON co.id = coalesce(k.company_id, TRY_CAST(s.company_id AS BIGINT))
    WHERE co.name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo'))
SELECT company_id, company_name, count(*) AS users, count(before + after) AS measured,
       avg(before) FILTER (after IS NOT NULL) AS mean_before, avg(after) FILTER (before IS NOT NULL) AS mean_after,
       mean_after - mean_before AS change, count(*) FILTER (after > before) AS improved
FROM users GROUP BY ALL
