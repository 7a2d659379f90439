-- uses: _ledger
-- One row per fact row of the window with its path, date and conformed keys.
SELECT path, date, row_id, user_id, contract_id, plan_id, subscription_id, validation_code, action_id, company_ref
FROM ledger
