"""A trie of the turns that conversations begin with, and what sharing those beginnings saves.

Most beginnings occur once. A count-min sketch of their digests proves it for
nearly all of these, since it never counts too few. Their nodes are written
where they are read; only beginnings that may be shared are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import mix, small_batches
from sparkledger.session import checkpointed

#: Cells of the sketch for each beginning, and in all. A full sketch proves less; results stay the same.
CELLS_EACH, MOST_CELLS = 8, 1 << 25
#: Cells that are merged together.
SLICE_CELLS = 1 << 18
#: Turns of a conversation whose running values one task works out.
STRETCH = 1 << 16
#: Nodes whose children outnumber this share of all nodes are joined by broadcast: there are at most as many.
HOT_SHARE = 1000
NOTHING = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
NODE = ["a", "b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``size`` of the conversation, and each turn's content: hashes ``x`` and ``y`` and ``chars``.

    Turns are in order of their number, null first, then role and text. They are
    sorted by range, so that a very long conversation takes many tasks; the
    counts of each task's part then give every turn its place. Rows without a
    ``conv_id`` are left out; repeated rows are turns of their own.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turns = conversations.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ranged = turns.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64))
    at = F.monotonically_increasing_id()
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = checkpointed(ranged.sortWithinPartitions(*order).select(
        "conv_id", at.alias("at"), F.shiftright(at, 33).alias("part"), F.xxhash64("role", "text").alias("x"), F.xxhash64("text", "role").alias("y"),
        F.char_length("text").cast("long").alias("chars")))
    parts = rows.groupBy("conv_id", "part").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("conv_id", "part", (F.coalesce(earlier, F.lit(0)) - F.col("begin")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("place"), "size", "x", "y", "chars")


def with_shared_openings(turns: DataFrame, donor: Column, borrowed: Column, most: int) -> DataFrame:
    """Let each conversation begin with turns of another one: ``conv_id``, ``depth`` (from 1), ``length`` (all turns), ``x``, ``y``, ``chars``.

    The first ``borrowed`` turns of conversation ``donor`` (at most ``most``, fewer if it
    has fewer) replace as many of the conversation's own. Both are expressions of
    ``conv_id``. A row of depth 0 stands for each conversation as a whole.
    """
    openings = turns.filter(F.col("place") < most).join(turns.select(donor.alias("conv_id")).distinct(), "conv_id", "left_semi")
    openings = openings.groupBy(F.col("conv_id").alias("donor")).agg(F.sort_array(F.collect_list(F.struct("place", "x", "y", "chars"))).alias("opening"))
    heads = turns.filter("place = 0").select("conv_id", "size", donor.alias("donor"), borrowed.alias("borrowed")).join(openings, "donor", "left")
    opening = F.slice(F.coalesce("opening", F.array()), F.lit(1), F.col("borrowed"))
    heads = heads.select("conv_id", "size", "borrowed", opening.alias("opening")).withColumn("got", F.size("opening").cast("long"))
    heads = checkpointed(heads.withColumn("length", F.col("got") + F.greatest(F.lit(0), F.col("size") - F.col("borrowed"))))
    root = F.array(F.struct(F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(0).cast("long").alias("chars")))
    first = heads.select("conv_id", "length", F.explode(F.concat(root, "opening")).alias("t")).select(
        "conv_id", (F.col("t.place") + 1).alias("depth"), "length", "t.x", "t.y", "t.chars")
    # A conversation tells each stretch of its own turns how far they move.
    own = turns.filter(F.col("place") >= borrowed).withColumn("stretch", F.expr(f"place div {STRETCH}"))
    stretches = heads.filter("size > borrowed").select(
        "conv_id", "length", (F.col("got") - F.col("borrowed") + 1).alias("shift"),
        F.explode(F.expr(f"sequence(cast(borrowed as long) div {STRETCH}, (size - 1) div {STRETCH})")).alias("stretch"))
    own = own.join(stretches, ["conv_id", "stretch"]).select("conv_id", (F.col("place") + F.col("shift")).alias("depth"), "length", "x", "y", "chars")
    return first.unionByName(own)


def running(rows: DataFrame, values: dict[str, Column], combine: str, falling: bool = False) -> DataFrame:
    """Combine each conversation's values from depth 0 on (or, ``falling``, from its end), stretch by stretch."""
    order = F.col("depth").desc() if falling else F.col("depth")
    rows = rows.withColumns({**values, "stretch": F.expr(f"depth div {STRETCH}")})
    fold = {c: F.expr(f"{combine}({c})") for c in values}
    inside = Window.partitionBy("conv_id", "stretch").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc() if falling else F.col("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.filter(F.col("length") >= STRETCH).groupBy("conv_id", "stretch").agg(*[v.alias(c) for c, v in fold.items()])
    carried = totals.select("conv_id", "stretch", *[v.over(later).alias(f"carried_{c}") for c, v in fold.items()])
    joined = rows.withColumns({c: v.over(inside) for c, v in fold.items()}).join(carried, ["conv_id", "stretch"], "left")
    sign = "^" if combine == "bit_xor" else "+"
    return joined.withColumns({c: F.expr(f"{c} {sign} coalesce(carried_{c}, 0)") for c in values}).drop("stretch", *[f"carried_{c}" for c in values])


def _cells(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """Where each row of the sketch counts the digests: the rows are the halves of one array."""
    half = np.uint64(cells // 2)
    return [(digests % half).astype(np.int64), (mix(digests) % half + half).astype(np.int64)]


def count_sketch(digests: DataFrame, rows: int) -> np.ndarray:
    """Counts of the digests ``a``, none above 2: whether a beginning occurs once is all that is asked."""
    cells = SLICE_CELLS
    while cells < min(MOST_CELLS, CELLS_EACH * rows):
        cells *= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint8)
        for batch in batches:
            for at in _cells(batch.column(0).to_numpy().view(np.uint64), cells):
                at, n = np.unique(at, return_counts=True)
                counts[at] = np.minimum(2, counts[at] + n)
        slices = counts.reshape(-1, SLICE_CELLS)
        used = np.flatnonzero(slices.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([np.packbits([slices[i] == 1, slices[i] == 2]).tobytes() for i in used], pa.binary())],
                                         names=["slice", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, twice = np.frombuffer(bits.as_buffer(), np.uint8).reshape(2, -1)
                known = held.setdefault(i, np.zeros((2, len(once)), np.uint8))
                known[1] |= twice | known[0] & once
                known[0] = (known[0] | once) & ~known[1]
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), pa.array([v.tobytes() for v in held.values()], pa.binary())], names=["slice", "bits"])

    schema = "slice long, bits binary"
    merged = digests.select("a").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema)
    out = np.zeros((cells // SLICE_CELLS, SLICE_CELLS), np.uint8)
    for r in merged.collect():  # MOST_CELLS / 4 bytes at most
        once, twice = np.unpackbits(np.frombuffer(r["bits"], np.uint8)).reshape(2, -1)
        out[r["slice"]] = once + 2 * twice
    return out.ravel()


def screened(prefixes: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Add ``alone`` and ``parent_alone``: the sketch proves that no other conversation begins like this, or like its parent."""
    packed, cells = np.packbits(sketch == 1), len(sketch)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = np.unpackbits(packed).astype(bool)
        for batch in batches:
            found = []
            for name, least in (("a", 0), ("pa", 1)):
                hits = [single[at] for at in _cells(batch.column(name).to_numpy().view(np.uint64), cells)]
                # One count of one is enough; the root always counts as shared.
                found.append((hits[0] | hits[1]) & (batch.column("depth").to_numpy() > least))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*batch.schema.names, "alone", "parent_alone"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(look_up, f"{fields}, alone boolean, parent_alone boolean")


def ends_digest(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the hash of its conversations' ids, ascending and joined by commas.

    Ids are sorted by range and joined a batch at a time, so that what one task
    hashes in order are a few long strings for each node, however many end there.
    """
    order = [*NODE, "conv_id"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else np.zeros(0, int)
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())], names=[*order, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), d)) for d in done], schema=kinds)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, state.hexdigest())))], schema=kinds)

    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "a long, b long, conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(digest, "a long, b long, ends_sha256 string")


def with_parents(children: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Add ``parent_conv_id``. A node with very many children is broadcast, so that they needn't meet in one task."""
    hot = F.col("n_children") > total // HOT_SHARE
    named = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), hot.alias("hot"))
    parts = [children.join(F.broadcast(named.filter("hot")), ["pa", "pb"]), children.join(named.filter("not hot"), ["pa", "pb"])]
    return parts[0].unionByName(parts[1]).drop("hot")


def trie(prefixes: DataFrame) -> DataFrame:
    """All nodes of the trie of the given conversations (``conv_id``, ``depth`` from 0, ``length``, content ``x`` and ``y``, ``chars``).

    A beginning's digest is the exclusive or of its turns' hashes, each salted with
    its depth: 128 bits, so that even 10^12 of them hardly ever clash.

    Each node's smallest member owns it, and a member of a node is a member of all
    its ancestors. So sums over a subtree are sums over the members of its top:
    what each of them owns from there on, which a running sum gives. That takes the
    same few shuffles however deep the trie is.

    Returns, for each node, ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens``
    (characters that needn't be stored again, in its subtree) and ``ends_sha256`` (of
    the ids of conversations that end there).
    """
    small_batches(prefixes.sparkSession)
    salted = {"own_a": F.when(F.col("depth") > 0, F.xxhash64("depth", "x", "y")).otherwise(F.lit(0)),
              "own_b": F.when(F.col("depth") > 0, F.xxhash64("y", "x", "depth")).otherwise(F.lit(0))}
    rows = prefixes.withColumns(salted).withColumns({"a": F.col("own_a"), "b": F.col("own_b")})
    rows = running(rows, {"a": F.col("a"), "b": F.col("b")}, "bit_xor")
    rows = checkpointed(rows.select("conv_id", "depth", "length", "chars", *NODE, F.expr("a ^ own_a").alias("pa"), F.expr("b ^ own_b").alias("pb")))
    total = rows.count()
    rows = checkpointed(screened(rows, count_sketch(rows, total)))

    # Beginnings of one conversation only.
    ends = F.col("depth") == F.col("length")
    single = rows.filter("alone").select(
        "conv_id", "depth", "pa", "pb", "parent_alone", ends.alias("ends"), F.lit(1).cast("long").alias("n_convs"), (~ends).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NOTHING)).alias("ends_sha256"))
    tops = single.filter("not parent_alone")

    # The others, grouped.
    shared = rows.filter("not alone")
    groups = checkpointed(shared.groupBy(*NODE, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("pa").alias("pa"), F.first("pb").alias("pb"), F.first("chars").alias("chars"),
        F.first("parent_alone").alias("parent_alone")))
    kids = groups.filter("depth > 0").select("pa", "pb").unionByName(tops.select("pa", "pb")).groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
    nodes = checkpointed(groups.join(kids.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"]))

    # What each conversation owns at each depth, then from each depth on.
    none = F.lit(None).cast("long")
    owned = nodes.select("conv_id", "depth", none.alias("length"), none.alias("a"), none.alias("b"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"), (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    below = single.filter("ends").select("conv_id", "depth", none.alias("length"), none.alias("a"), none.alias("b"), zero.alias("saved_tokens"), one.alias("n_leaves"))
    members = shared.select("conv_id", "depth", "length", *NODE, zero.alias("saved_tokens"), zero.alias("n_leaves"))
    every = members.unionByName(owned).unionByName(below).withColumn("length", F.coalesce("length", "depth"))
    sums = running(every, {c: F.col(c) for c in ("saved_tokens", "n_leaves")}, "sum", falling=True).filter("a is not null")
    sums = sums.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    complete = nodes.join(sums, NODE).join(ends_digest(shared.filter(ends)), NODE, "left").fillna(NOTHING, ["ends_sha256"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = checkpointed(complete.select("pa", "pb", "parent_alone", *[c for c in columns if c != "parent_conv_id"]))
    children = found.filter("depth > 0 and not parent_alone").unionByName(tops.drop("ends"))
    # A child of a single conversation's node is its own, even where the sketch couldn't prove it.
    plain = found.filter("depth = 0 or parent_alone").unionByName(single.filter("parent_alone").drop("ends"))
    plain = plain.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return plain.select(columns).unionByName(with_parents(children, nodes, total).select(columns))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The trie of all conversations, each hundred of which share the opening turns of their first one.

    How many turns a conversation shares, up to five, follows from a checksum of its id.
    """
    turns = checkpointed(ordered_turns(read_corpus(spark, base, "conversations")))
    conv = F.col("conv_id")
    return trie(with_shared_openings(turns, conv - conv % 100, (F.crc32(conv.cast("string")) % 6).cast("int"), 5))
