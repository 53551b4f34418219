"""Records of the same firm."""

from sparkledger.plans.duplicate_parties import same_firm

SCHEMA = "counterparty_id long, entity_id long, name string, tax_no string, email string"


def _groups(spark, rows):
    return {r.counterparty_id: r.group_id for r in same_firm(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_matches_chain_within_an_entity_only(spark):
    # Made-up firms.
    rows = [(9, 1, "Işık  Ticaret", "111", None), (4, 1, " ISIK ticaret", None, "a@firm.test"), (7, 1, "Other", " ", "A@firm.test "),
            (5, 1, None, "", None), (6, 1, " ", " ", None), (1, 2, "Isik Ticaret", "111", "a@firm.test"), (3, 2, "111", None, None)]
    assert _groups(spark, rows) == {9: 4, 4: 4, 7: 4}


def test_long_chains_and_one_value_on_many_records(spark):
    # Record i shares its tax number with i + 1 or its email with i - 1, in turn.
    chain = [(1000 - i, 1, None, f"t{i // 2}", f"e{(i + 1) // 2}") for i in range(60)]
    crowd = [(2000 + i, 1, "One Name", None, None) for i in range(3000)]
    got = _groups(spark, chain + crowd)
    assert got == {r[0]: 941 for r in chain} | {r[0]: 2000 for r in crowd}


def test_no_records(spark):
    assert _groups(spark, []) == {}
