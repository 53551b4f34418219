"""The trie of conversations against one that is built turn by turn."""

import hashlib
import math
import os
import zlib
from collections import defaultdict

import pytest

from sparkledger.llm import prefix_trie as pt
from sparkledger.llm.corpus import SCHEMAS, read_corpus


def plain(rows):
    """All nodes by brute force, from rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(turns.get(c - int(math.fmod(c, 100)), [])[:h] + turns[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    out = {}
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1]) if node else 0
    for node, m in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out[node] = (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node], digest)
    return sorted(out.values(), key=repr)


def built(frame):
    turns = pt.ordered_turns(frame)
    conv = pt.F.col("conv_id")
    got = pt.trie(pt.with_shared_openings(turns, conv - conv % 100, (pt.F.crc32(conv.cast("string")) % 6).cast("int"), 5))
    return sorted((tuple(r) for r in got.collect()), key=repr)


@pytest.mark.parametrize("crowded", [False, True], ids=["roomy sketch", "crowded sketch"])
def test_nodes_equal_those_built_turn_by_turn(spark, monkeypatch, crowded):
    # Turns made up for the test.
    monkeypatch.setattr(pt, "STRETCH", 4)
    if crowded:
        monkeypatch.setattr(pt, "SLICE_CELLS", 64)
        monkeypatch.setattr(pt, "MOST_CELLS", 256)
    rows = [(c, t, ("user", "assistant")[t % 2], f"é turn {t} {c % (2 + t) if c % 3 else 0}") for c in range(420) for t in range(1 + c % 7)]
    rows += [(7, None, "system", "first of all"), (7, None, None, "x"), (8, 0, "user", None), (8, 0, "user", None), (None, 1, "user", "nobody's")]
    rows += [(1000 + i, t, "user", "the same") for i in range(60) for t in range(2)]  # many equal conversations, without a first one at times
    rows += [(2001, t, "user", f"long {t}") for t in range(90)] + [(2102, t, "user", f"long {t}") for t in range(80)] + [(-5, 1, "user", "below")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMAS["conversations"] + ", depth string").repartition(7)
    assert built(frame) == plain([r for r in rows])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip("no such tables")
    rows = [tuple(r) for r in read_corpus(spark, base, "conversations").collect()]
    assert sorted((tuple(r) for r in pt.conversation_trie(spark, base).collect()), key=repr) == plain(rows)


def test_empty_table(spark):
    assert built(spark.createDataFrame([], SCHEMAS["conversations"])) == []
