-- The whole close at 2025-12-31: reflection, income closing and result, only for entities with a class 6 balance to close.
WITH income AS ({{close_income_accounts}}),
closing AS (SELECT DISTINCT entity_id FROM income)
SELECT entity_id, 'reflect' AS stage, account_code, debit, credit FROM ({{close_cost_reflection}}) WHERE entity_id IN (SELECT entity_id FROM closing)
UNION ALL SELECT entity_id, 'income', account_code, debit, credit FROM income
UNION ALL SELECT entity_id, 'result', account_code, debit, credit FROM ({{close_tax_and_result}})
