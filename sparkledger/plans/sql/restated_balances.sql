-- Month-end balances that changed after the month was reported: every late line is paired with the months it missed.
WITH l AS (SELECT DISTINCT line_id, voucher_id, regexp_replace(trim(account_code), '\.0$', '') AS account_code, coalesce(debit, 0) - coalesce(credit, 0) AS net, asset_id FROM ledger_lines),
j AS (SELECT l.*, v.entity_id, v.posted_at, v.recorded_at FROM l JOIN ledger_vouchers v USING (voucher_id)),
months AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS ends FROM range(
    (SELECT date_trunc('month', min(posted_at)) FROM j)::TIMESTAMP, (SELECT max(recorded_at) FROM j)::TIMESTAMP, INTERVAL 1 MONTH) t(m)),
late AS (SELECT entity_id, account_code, month, ends, sum(net) AS late_amount, count(*) AS late_lines
         FROM j JOIN months ON posted_at < ends AND recorded_at >= ends GROUP BY ALL),
daily AS (SELECT entity_id, account_code, greatest(posted_at, recorded_at) AS known, net FROM j),
known AS (SELECT t.entity_id, t.account_code, t.month, sum(d.net) AS reported
          FROM late t JOIN daily d ON d.entity_id = t.entity_id AND d.account_code = t.account_code AND d.known < t.ends GROUP BY ALL)
SELECT t.entity_id, t.account_code, t.month, coalesce(k.reported, 0)::DECIMAL(28,2) AS reported, late_amount::DECIMAL(28,2) AS late_amount,
       (coalesce(k.reported, 0) + late_amount)::DECIMAL(28,2) AS restated, late_lines
FROM late t LEFT JOIN known k ON k.entity_id = t.entity_id AND k.account_code = t.account_code AND k.month = t.month
