-- uses: _ledger
-- Distinct opened contents and distinct mood entries per month and kept company.
SELECT month, company_id, company_name,
       count(DISTINCT CASE WHEN path = 'content' AND interaction = 'open' THEN content_id END)
           AS content_qty_unique_opened_content,
       count(DISTINCT CASE WHEN path = 'mood_tracker' THEN action_id END) AS mood_tracker_qty_moods_tracked
FROM rows WHERE path NOT IN ('sessions', 'daily_subscriptions', 'portal', 'business_charge', 'b2b_saas')
GROUP BY month, company_id, company_name
