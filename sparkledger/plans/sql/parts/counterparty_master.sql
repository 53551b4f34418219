-- Counterparty master from the change log: latest insert, removed by a later same-entity delete, fields of the latest same-entity update.
WITH ch AS (SELECT *, lower(trim(op)) AS o FROM counterparty_changes),
ins AS (SELECT counterparty_id, arg_max(entity_id, seq) AS owner, max(seq) AS ins_seq FROM ch WHERE o = 'insert' GROUP BY counterparty_id),
aft AS (SELECT ch.* FROM ch JOIN ins USING (counterparty_id) WHERE ch.entity_id = ins.owner AND ch.seq > ins.ins_seq),
eff AS (SELECT counterparty_id, max(seq) AS seq FROM (
          SELECT counterparty_id, ins_seq AS seq FROM ins UNION ALL SELECT counterparty_id, seq FROM aft WHERE o = 'update')
        GROUP BY counterparty_id)
SELECT ch.counterparty_id, ch.entity_id, ch.name, ch.kind, ch.tax_no, ch.phone, ch.email, ch.address, ch.seq AS last_seq
FROM ch JOIN eff USING (counterparty_id, seq)
WHERE counterparty_id NOT IN (SELECT counterparty_id FROM aft WHERE o = 'delete')
