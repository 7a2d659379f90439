-- Company of each distinct app action and session, and whether it is a kept account.
WITH r AS (
    (SELECT action_id AS row_id, 'app_actions' AS "table", contract_id, CAST(NULL AS BIGINT) AS ref
     FROM app_actions WHERE action_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY _synced_at DESC, contract_id DESC NULLS LAST) = 1)
    UNION ALL
    (SELECT event_id, 'sessions', contract_id, TRY_CAST(company_id AS BIGINT)
     FROM sessions WHERE event_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _synced_at DESC, contract_id DESC NULLS LAST,
                                company_id DESC NULLS LAST) = 1)),
kept AS (SELECT id FROM company WHERE name IS NOT NULL
         AND name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo'))
SELECT r.row_id, r."table", coalesce(k.company_id, r.ref) AS company_id,
       coalesce(coalesce(k.company_id, r.ref) IN (SELECT id FROM kept), false) AS kept
FROM r LEFT JOIN contracts k ON r.contract_id = k.id
