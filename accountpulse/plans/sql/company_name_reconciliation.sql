-- Billed company names against the register.
WITH b AS (SELECT DISTINCT company_id, company_name FROM saas_fee_payments)
SELECT b.company_id, b.company_name, c.name AS register_name,
       CASE WHEN c.name IS NULL OR b.company_name IS NULL THEN 'missing'
            WHEN b.company_name = c.name THEN 'exact'
            WHEN lower(trim(b.company_name)) = lower(trim(c.name)) THEN 'normalized'
            ELSE 'different' END AS status
FROM b LEFT JOIN company c ON c.id = b.company_id
