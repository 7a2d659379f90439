-- External portal visitors joined into persons by shared devices and email addresses.
WITH RECURSIVE ext AS (
    SELECT DISTINCT coalesce(user_id, user_pseudo_id) AS visitor, user_pseudo_id AS device, nullif(trim(lower(email)), '') AS email
    FROM portal_actions WHERE NOT coalesce(contains(lower(email), 'staffdesk'), false)),
keys AS (SELECT DISTINCT visitor, 'd' || device AS k FROM ext UNION SELECT visitor, 'e' || email FROM ext WHERE email IS NOT NULL),
least_of AS (SELECT k, min(visitor) AS hub FROM keys GROUP BY k),
edges AS (SELECT DISTINCT visitor AS a, hub AS b FROM keys JOIN least_of USING (k) UNION SELECT hub, visitor FROM keys JOIN least_of USING (k)),
reach AS (SELECT visitor, visitor AS other FROM ext UNION SELECT reach.visitor, edges.b FROM reach JOIN edges ON edges.a = reach.other),
persons AS (SELECT visitor, min(other) AS person FROM reach GROUP BY visitor)
SELECT visitor, person, count(*) OVER (PARTITION BY person) AS visitors FROM persons
