-- Companies with a name that is not an internal or test account.
SELECT id, name FROM company
WHERE name IS NOT NULL AND name NOT IN ('Internal Test Account', 'Marketing Campaigns', 'HR Month Promo')
