-- Signed legs (debit positive) of every accepted document whose rule needs only the document.
WITH rj AS ({{document_rejects}}),
d0 AS (SELECT DISTINCT ON (doc_id) * FROM source_docs WHERE doc_id NOT IN (SELECT doc_id FROM rj) AND kind NOT IN ('asset_sale', 'stock_count')),
d AS (SELECT *, nullif(regexp_replace(trim(debit_account), '\.0$', ''), '') AS da, nullif(regexp_replace(trim(credit_account), '\.0$', ''), '') AS ca,
             coalesce(nullif(regexp_replace(trim(payment_account), '\.0$', ''), ''), CASE WHEN kind LIKE 'security%' THEN '102' ELSE '100' END) AS pay,
             coalesce(nullif(regexp_replace(trim(sales_account), '\.0$', ''), ''), '600') AS sal,
             coalesce(nullif(regexp_replace(trim(stock_account), '\.0$', ''), ''), '153') AS stk,
             coalesce(nullif(regexp_replace(trim(purchase_account), '\.0$', ''), ''), '153') AS pur,
             coalesce(nullif(regexp_replace(trim(security_account), '\.0$', ''), ''), '110') AS sec,
             nullif(regexp_replace(trim(account), '\.0$', ''), '') AS acc, lower(trim(action)) AS act,
             floor(net * coalesce(vat_rate, 20) + 0.5) / 100 AS vat, coalesce(cost, 0) AS cost0, coalesce(commission, 0) AS comm,
             coalesce(new_amount, amount) AS new,
             floor(debit * coalesce(fx_rate, 1) * 100 + 0.5) / 100 AS dc, floor(credit * coalesce(fx_rate, 1) * 100 + 0.5) / 100 AS cc,
             floor(quantity * price * 100 + 0.5) / 100 AS gross, floor(quantity * coalesce(unit_cost, price) * 100 + 0.5) / 100 AS scost
      FROM d0),
x AS (SELECT *, coalesce(acc, CASE WHEN kind IN ('prepaid_expense', 'accrued_expense') THEN '770' WHEN kind = 'doubtful_provision' THEN '120'
                                   WHEN kind IN ('long_term_loan', 'debt_reclassification', 'long_term_repayment') THEN '400'
                                   WHEN kind LIKE 'memo%' THEN '900' ELSE '100' END) AS a FROM d),
y AS (SELECT *, CAST(CAST(trunc(TRY_CAST(a AS DECIMAL(20,4))) AS BIGINT) + 1 AS VARCHAR) AS a_plus,
             CAST(CAST(trunc(TRY_CAST(a AS DECIMAL(20,4))) AS BIGINT) - 100 AS VARCHAR) AS a_minus, gross - scost AS gain FROM x),
el AS (SELECT doc_id, i, lines[i] AS e FROM (SELECT doc_id, lines, generate_subscripts(lines, 1) AS i FROM y WHERE kind IN ('compound', 'opening'))),
ek AS (SELECT el.doc_id, el.i, regexp_replace(trim(e.account_code), '\.0$', '') AS code, lower(trim(e.side)) AS side, e.amount AS amount,
              TRY_CAST(split_part(regexp_replace(trim(e.account_code), '\.0$', ''), '.', 1) AS INTEGER) AS m
       FROM el WHERE regexp_replace(trim(coalesce(e.account_code, '')), '\.0$', '') <> '' AND e.amount > 0),
legs AS (
  SELECT doc_id, 1 AS step, 1 AS o, pay AS code, net + vat AS s FROM y WHERE kind = 'sale'
  UNION ALL SELECT doc_id, 1, 2, sal, -net FROM y WHERE kind = 'sale'
  UNION ALL SELECT doc_id, 1, 3, '391', -vat FROM y WHERE kind = 'sale'
  UNION ALL SELECT doc_id, 2, 1, '621', cost0 FROM y WHERE kind = 'sale'
  UNION ALL SELECT doc_id, 2, 2, stk, -cost0 FROM y WHERE kind = 'sale'
  UNION ALL SELECT doc_id, 1, 1, pur, net FROM y WHERE kind = 'purchase'
  UNION ALL SELECT doc_id, 1, 2, '191', vat FROM y WHERE kind = 'purchase'
  UNION ALL SELECT doc_id, 1, 3, pay, -(net + vat) FROM y WHERE kind = 'purchase'
  UNION ALL SELECT doc_id, 1, 1, da, dc FROM y WHERE kind = 'simple'
  UNION ALL SELECT doc_id, 1, 2, ca, -cc FROM y WHERE kind = 'simple'
  UNION ALL SELECT doc_id, 1, i, code, CASE WHEN side = 'debit' THEN amount ELSE -amount END FROM ek WHERE doc_id IN (SELECT doc_id FROM y WHERE kind = 'compound')
  UNION ALL SELECT doc_id, 1, i, code,
                   CASE WHEN (side = 'asset' AND coalesce(m NOT IN (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299), true))
                          OR (side = 'funding' AND coalesce(m IN (322, 501, 580, 591), false)) THEN amount ELSE -amount END
            FROM ek WHERE doc_id IN (SELECT doc_id FROM y WHERE kind = 'opening')
  UNION ALL SELECT doc_id, 1, 1, '128', amount FROM y WHERE kind = 'doubtful_provision'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'doubtful_provision'
  UNION ALL SELECT doc_id, 2, 1, '654', amount FROM y WHERE kind = 'doubtful_provision'
  UNION ALL SELECT doc_id, 2, 2, '129', -amount FROM y WHERE kind = 'doubtful_provision'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'doubtful_collection'
  UNION ALL SELECT doc_id, 1, 2, '128', -amount FROM y WHERE kind = 'doubtful_collection'
  UNION ALL SELECT doc_id, 2, 1, '129', amount FROM y WHERE kind = 'doubtful_collection'
  UNION ALL SELECT doc_id, 2, 2, '654', -amount FROM y WHERE kind = 'doubtful_collection'
  UNION ALL SELECT doc_id, 1, 1, '129', amount FROM y WHERE kind = 'doubtful_writeoff'
  UNION ALL SELECT doc_id, 1, 2, '128', -amount FROM y WHERE kind = 'doubtful_writeoff'
  UNION ALL SELECT doc_id, 1, 1, '121', new FROM y WHERE kind = 'note_receivable_renewal'
  UNION ALL SELECT doc_id, 1, 2, '121', -amount FROM y WHERE kind = 'note_receivable_renewal'
  UNION ALL SELECT doc_id, 1, 3, '642', -(new - amount) FROM y WHERE kind = 'note_receivable_renewal'
  UNION ALL SELECT doc_id, 1, 1, '121', amount FROM y WHERE kind = 'note_to_bank'
  UNION ALL SELECT doc_id, 1, 2, '121', -amount FROM y WHERE kind = 'note_to_bank'
  UNION ALL SELECT doc_id, 1, 1, '102', amount FROM y WHERE kind = 'note_bank_collection'
  UNION ALL SELECT doc_id, 1, 2, '121', -amount FROM y WHERE kind = 'note_bank_collection'
  UNION ALL SELECT doc_id, 1, 1, '100', amount FROM y WHERE kind = 'note_cash_collection'
  UNION ALL SELECT doc_id, 1, 2, '121', -amount FROM y WHERE kind = 'note_cash_collection'
  UNION ALL SELECT doc_id, 1, 1, '321', amount FROM y WHERE kind = 'note_payable_renewal'
  UNION ALL SELECT doc_id, 1, 2, '780', new - amount FROM y WHERE kind = 'note_payable_renewal'
  UNION ALL SELECT doc_id, 1, 3, '321', -new FROM y WHERE kind = 'note_payable_renewal'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'note_endorsement'
  UNION ALL SELECT doc_id, 1, 2, '121', -amount FROM y WHERE kind = 'note_endorsement'
  UNION ALL SELECT doc_id, 1, 1, sec, gross FROM y WHERE kind = 'security_buy'
  UNION ALL SELECT doc_id, 1, 2, '653', comm FROM y WHERE kind = 'security_buy'
  UNION ALL SELECT doc_id, 1, 3, pay, -(gross + comm) FROM y WHERE kind = 'security_buy'
  UNION ALL SELECT doc_id, 1, 1, pay, gross - comm FROM y WHERE kind = 'security_sell'
  UNION ALL SELECT doc_id, 1, 2, '653', comm FROM y WHERE kind = 'security_sell'
  UNION ALL SELECT doc_id, 1, 3, sec, -scost FROM y WHERE kind = 'security_sell'
  UNION ALL SELECT doc_id, 1, 4, '645', -greatest(gain, 0) FROM y WHERE kind = 'security_sell'
  UNION ALL SELECT doc_id, 1, 5, '655', greatest(-gain, 0) FROM y WHERE kind = 'security_sell'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'memo_open'
  UNION ALL SELECT doc_id, 1, 2, a_plus, -amount FROM y WHERE kind = 'memo_open'
  UNION ALL SELECT doc_id, 1, 1, a_plus, amount FROM y WHERE kind = 'memo_close'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'memo_close'
  UNION ALL SELECT doc_id, 1, 1, '180', amount FROM y WHERE kind = 'prepaid_expense'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'prepaid_expense'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'accrued_expense'
  UNION ALL SELECT doc_id, 1, 2, '381', -amount FROM y WHERE kind = 'accrued_expense'
  UNION ALL SELECT doc_id, 1, 1, acc, amount FROM y WHERE kind = 'deferred_income'
  UNION ALL SELECT doc_id, 1, 2, '380', -amount FROM y WHERE kind = 'deferred_income'
  UNION ALL SELECT doc_id, 1, 1, '181', amount FROM y WHERE kind = 'accrued_income'
  UNION ALL SELECT doc_id, 1, 2, acc, -amount FROM y WHERE kind = 'accrued_income'
  UNION ALL SELECT doc_id, 1, 1, '102', amount FROM y WHERE kind = 'long_term_loan'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'long_term_loan'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'debt_reclassification'
  UNION ALL SELECT doc_id, 1, 2, a_minus, -amount FROM y WHERE kind = 'debt_reclassification'
  UNION ALL SELECT doc_id, 1, 1, '770', amount FROM y WHERE kind = 'severance_provision'
  UNION ALL SELECT doc_id, 1, 2, '472', -amount FROM y WHERE kind = 'severance_provision'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'long_term_repayment'
  UNION ALL SELECT doc_id, 1, 2, '102', -amount FROM y WHERE kind = 'long_term_repayment'
  UNION ALL SELECT doc_id, 1, 1, '159', amount FROM y WHERE kind = 'advance' AND act = 'pay'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'advance' AND act = 'pay'
  UNION ALL SELECT doc_id, 1, 1, '153', net FROM y WHERE kind = 'advance' AND act = 'deliver'
  UNION ALL SELECT doc_id, 1, 2, '191', vat FROM y WHERE kind = 'advance' AND act = 'deliver'
  UNION ALL SELECT doc_id, 1, 3, '159', -amount FROM y WHERE kind = 'advance' AND act = 'deliver'
  UNION ALL SELECT doc_id, 1, 4, a, -(net + vat - amount) FROM y WHERE kind = 'advance' AND act = 'deliver'
  UNION ALL SELECT doc_id, 1, 1, a, amount FROM y WHERE kind = 'deposit' AND act = 'take'
  UNION ALL SELECT doc_id, 1, 2, '326', -amount FROM y WHERE kind = 'deposit' AND act = 'take'
  UNION ALL SELECT doc_id, 1, 1, '326', amount FROM y WHERE kind = 'deposit' AND act = 'refund'
  UNION ALL SELECT doc_id, 1, 2, a, -amount FROM y WHERE kind = 'deposit' AND act = 'refund'
  UNION ALL SELECT doc_id, 1, 1, '326', amount FROM y WHERE kind = 'deposit' AND act = 'forfeit'
  UNION ALL SELECT doc_id, 1, 2, '679', -amount FROM y WHERE kind = 'deposit' AND act = 'forfeit')
SELECT y.entity_id, y.doc_id, y.kind, y.posted_at, l.step, l.o, l.code, l.s FROM legs l JOIN y USING (doc_id) WHERE l.s <> 0
