-- uses: _ledger
-- Each ledger row of a kept account with company, contract, plan, snapshot status, client and corp flags.
SELECT path, date, row_id, user_id, company_id, company_name, contract_type, plan_type, plan_active,
       eligible_category, sub_status, is_client, corp
FROM rows
