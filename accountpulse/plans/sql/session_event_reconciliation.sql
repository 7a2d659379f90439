-- Events that one side lacks, or whose latest session row differs from the platform's record.
WITH s AS (SELECT * FROM sessions
           QUALIFY row_number() OVER (PARTITION BY event_id
               ORDER BY _synced_at DESC, day DESC, status DESC, session_type DESC, company_id DESC, contract_id DESC,
                        price DESC, charge_value DESC, b2b_paid_value DESC) = 1),
p AS (SELECT * FROM platform_events WHERE event_type = 'session'),
j AS (SELECT coalesce(s.event_id, p.event_id) AS event_id,
             CASE WHEN p.event_id IS NULL THEN 'missing_in_events' WHEN s.event_id IS NULL THEN 'missing_in_sessions' END AS missing,
             list_filter([CASE WHEN s.day IS DISTINCT FROM p.day THEN 'day' END,
                          CASE WHEN s.status IS DISTINCT FROM p.status THEN 'status' END,
                          CASE WHEN s.session_type IS DISTINCT FROM p.session_type THEN 'session_type' END,
                          CASE WHEN s.company_id IS DISTINCT FROM p.company_id THEN 'company_id' END,
                          CASE WHEN s.contract_id IS DISTINCT FROM p.contract_id THEN 'contract_id' END,
                          CASE WHEN s.price IS DISTINCT FROM p.price THEN 'price' END,
                          CASE WHEN s.charge_value IS DISTINCT FROM p.charge_value THEN 'charge_value' END,
                          CASE WHEN s.b2b_paid_value IS DISTINCT FROM p.b2b_paid_value THEN 'b2b_paid_value' END],
                         lambda x: x IS NOT NULL) AS differing,
             CAST(coalesce(s.price, 0) - coalesce(p.price, 0) AS DECIMAL(28,6)) AS price_gap
      FROM s FULL JOIN p ON s.event_id = p.event_id)
SELECT event_id, coalesce(missing, 'different') AS issue, CASE WHEN missing IS NULL THEN differing ELSE [] END AS fields, price_gap
FROM j WHERE missing IS NOT NULL OR len(differing) > 0
