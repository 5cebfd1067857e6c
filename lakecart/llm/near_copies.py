"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Two shingle sets whose Jaccard similarity reaches the threshold differ in a
bounded number of shingles.  The shingle domain is cut into more parts than
that, so on at least one part the two sets agree completely; the hash of a
set's shingles in one part is a signature, and similar sets share one.

* How many shingles may differ depends on set size, so parts are numbered per
  size band, and a set whose larger partners may lie in the next band signs
  there too.
* A part where a set has nothing signs nothing.  If a set does not fill more
  parts than may differ, it signs again with twice as many parts.  Both sets
  of a similar pair sign all levels up to where the first of them is done, so
  a filled part on which they agree always exists.
* Passages that very many documents share would give unrelated documents equal
  signatures.  Their shingles are left out of the first levels.  That only
  shrinks differences, so no pair is lost, whatever shingles are chosen.

Texts with equal shingle sets are one node from the start.  Of each signature's
nodes, all are compared with the best connected one first, then, if many are left
outside, those with a few other members in turn, and only what is still outside
then with everyone, block by block.  So every pair that shares a signature is
either compared or already connected, and large groups of near copies cost a few
comparisons per member instead of one per pair.

Defined results: a text without words, or NULL, is linked with nothing; rows
repeating an id are read as texts of their own; rows with a NULL id are linked
like others, but give no component its id; an empty table gives an empty table.
Sets and their hashes have 64 bits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.links import component_roots
from lakecart.llm.shingles import WORDS, mix, shingle_sets
from lakecart.session import Workspace

# Similar means 100 * intersection >= SIMILAR * union.
SIMILAR = 75
# A shingle in more than this share of documents is common.
COMMON_SHARE = 1 / 1000
COMMON_LEAST = 20
# Members that outsiders of a group are compared with at each turn, over all groups they share.
PIVOTS = 4
# Up to so many comparisons per text are made at once, without looking for such members first.
FEW = 1000
# Shingles in a block of sets that one task compares with another block; a larger set is a block of its own.
BLOCK_SHINGLES = 1 << 21
# Bits of the filter that picks texts by id: so many for each id, up to the largest number.
FILTER_BITS = 16
FILTER_MOST = 1 << 26
# Texts among which a task looks for frequent shingles, and how many shingles they have together.
LOT_TEXTS = 10_000
LOT_SHINGLES = 1 << 22
# Rows whose sets or signatures a task holds at once.
HELD = 1500
# Levels that leave common shingles out, before those that use all.
_RARE_LEVELS = 3
_MEAN_PER_PART = 2.9

_U64 = np.uint64
_BANDS = [1, 2, 3, 5]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(int(_BANDS[-1] * 1.7))


def _node(own: np.ndarray) -> int:
    """One number for a whole set."""
    total = mix(own + _U64(len(own))).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total).view(np.int64)[0])


def signatures(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """PartEnum signatures of one sorted set; ``common`` holds the common shingles, sorted."""
    size = len(own)
    rare = own
    if len(common):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        rare = own[common[at] != own]
    largest = size * 100 // SIMILAR
    found = []
    band = int(np.searchsorted(_BANDS, size, side="right")) - 1
    while _BANDS[band] <= largest:
        top = _BANDS[band + 1] - 1
        # Sets of sizes a and b with similarity s differ in at most (a + b)(1 - s)/(1 + s) shingles.
        differ = (size + min(largest, top)) * (100 - SIMILAR) // (100 + SIMILAR)
        base = int(top / _MEAN_PER_PART) + 1
        level = 0
        while True:
            uses, parts = (rare, base << level) if level < _RARE_LEVELS else (own, base << (level - _RARE_LEVELS))
            if len(uses):
                # The set is sorted, so equal parts of the domain are slices of it.
                part = ((uses >> _U64(32)) * _U64(parts)) >> _U64(32)
                starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                sums = np.add.reduceat(mix(uses), starts)
                found.append(mix(sums + mix(part[starts] + _U64((band << 48) | (level << 40)))))
                if len(starts) > differ:
                    break
            level += 1
        band += 1
    return np.concatenate(found)


def _batch(schema: list[tuple[str, pa.DataType]], columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], [n for n, _ in schema])


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time."""
    return (b.slice(at, HELD) for b in batches for at in range(0, b.num_rows, HELD))


def _often(every: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least so many times, and how many; sorts ``every`` in place."""
    every.sort()
    common = np.unique(every[least - 1 :][every[least - 1 :] == every[: max(0, len(every) - least + 1)]])
    return common, np.searchsorted(every, common, side="right") - np.searchsorted(every, common)


def _read_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and node of every set.  The first row of a lot of texts also has the shingles that are frequent in the lot."""
    schema = [
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
        ("common", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ]
    rows: list[tuple] = []
    distinct, held, filled = set(), np.empty(LOT_SHINGLES, np.uint64), 0

    def lot() -> pa.RecordBatch:
        common, counts = _often(held[:filled], math.ceil(max(COMMON_LEAST / 2, COMMON_SHARE * len(rows))))
        rest = [None] * (len(rows) - 1)
        return _batch(schema, (*zip(*rows), [common.view(np.int64), *rest], [counts, *rest]))

    for batch in _parts(batches):
        for doc_id, own in zip(batch.column(0).to_pylist(), shingle_sets(_texts(batch.column(1)), words)):
            if rows and (len(rows) == LOT_TEXTS or filled + len(own) > len(held)):
                yield lot()
                rows, distinct, filled = [], set(), 0
            node = _node(own) if len(own) else None
            rows.append((doc_id, len(own), node))
            if node is not None and node not in distinct:
                distinct.add(node)
                if len(own) > len(held):
                    held = np.empty(len(own), np.uint64)
                held[filled : filled + len(own)] = own
                filled += len(own)
    if rows:
        yield lot()


def _sign(batches: Iterable[pa.RecordBatch], words: int, common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Signatures packed per bucket: the nodes, how many signatures each has there, and the signatures."""
    schema = [("bucket", pa.int32()), ("nodes", pa.binary()), ("counts", pa.binary()), ("signatures", pa.binary())]
    for batch in _parts(batches):
        sets = {_node(own): own for own in shingle_sets(_texts(batch.column(0)), words) if len(own)}
        if not sets:
            continue
        signed = [signatures(own, common) for own in sets.values()]
        nodes = np.fromiter(sets, np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in signed])
        every = np.concatenate(signed)
        bucket = ((every >> _U64(32)) * _U64(buckets) >> _U64(32)).astype(np.int64)
        order = np.argsort(bucket * len(sets) + owner, kind="stable")
        bucket, owner, every = bucket[order], owner[order], every[order].astype("<u4")
        rows = []
        for lot in np.split(np.arange(len(order)), np.flatnonzero(np.diff(bucket)) + 1):
            own, counts = np.unique(owner[lot], return_counts=True)
            rows.append((int(bucket[lot[0]]), nodes[own].tobytes(), counts.astype("<u4").tobytes(), every[lot].tobytes()))
        yield _batch(schema, zip(*rows))


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of nodes with an equal signature, bucket by bucket, as rows come ordered by bucket."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, lot in groupby(rows, key=lambda r: r[0]):
        keys, members = [], []
        for _, nodes, counts, own in lot:
            keys.append(np.frombuffer(own, "<u4"))
            members.append(np.repeat(np.frombuffer(nodes, np.int64), np.frombuffer(counts, "<u4")))
        yield _equal(np.concatenate(keys), np.concatenate(members))


def _equal(key: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
    """Groups of members with an equal key; groups with the same members are given once."""
    order = np.lexsort((member, key))
    key, member = key[order], member[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (member[1:] != member[:-1])))
    key, member = key[new], member[new]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    groups = mix(np.add.reduceat(mix(member.view(np.uint64)), starts) + sizes.astype(np.uint64))
    chosen = np.zeros(len(starts), bool)
    chosen[np.unique(groups, return_index=True)[1]] = True
    chosen &= sizes > 1
    wanted = np.repeat(chosen, sizes)
    return _batch([("group", pa.int64()), ("node", pa.int64())], (np.repeat(groups[chosen], sizes[chosen]).view(np.int64), member[wanted]))


def _sketch(own: np.ndarray) -> bytes:
    """One bit per slot of a hash table: whether the set has an odd number of shingles there.

    Two sketches differ in no more bits than their sets do in shingles, also
    when the wider one is folded to the width of the other.
    """
    width = 1 << max(6, (4 * len(own) - 1).bit_length())
    odd = np.bincount((own & _U64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _bits_apart(ones: list[bytes], others: list[bytes]) -> Iterator[np.ndarray]:
    """Per sketch of ``ones``, in how many bits it differs from each of ``others``; both lists have one width each."""
    one, other = (np.frombuffer(b"".join(s), np.uint64).reshape(len(s), -1) for s in (ones, others))
    width = min(one.shape[1], other.shape[1])
    one, other = (np.bitwise_xor.reduce(s.reshape(len(s), -1, width), axis=1) for s in (one, other))
    for row in one:
        yield np.bitwise_count(other ^ row).sum(axis=1, dtype=np.int64)


def _may_be_similar(apart: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return apart * (100 + SIMILAR) <= sizes * (100 - SIMILAR)


def _sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches do not rule a link out."""
    for batch in batches:
        sketches = zip(batch.column("one").to_pylist(), batch.column("other").to_pylist())
        apart = np.array([int(next(_bits_apart([a], [b]))[0]) for a, b in sketches], np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(_may_be_similar(apart, batch.column("sizes").to_numpy())))


def _id_filter(ids: DataFrame, n: int) -> np.ndarray:
    """A bit for the hash of every ``doc_id``.  Other ids may meet a set bit; the size is bounded, however many ids there are."""
    bits = min(FILTER_MOST, max(64, 1 << (FILTER_BITS * n).bit_length()))
    slot = F.xxhash64("doc_id").bitwiseAND(F.lit(bits - 1))
    found = (
        ids.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    )
    chosen = np.zeros(bits // 64, np.int64)
    chosen[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return chosen


def _picked(batches: Iterable[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts whose id has its bit in the filter, and all without an id; rows are ``hash`` (NULL without id) and ``text``."""
    for batch in batches:
        slot = batch.column(0).fill_null(0).to_numpy() & (64 * len(chosen) - 1)
        picked = pa.array((chosen[slot >> 6] >> (slot & 63)) & 1 == 1)
        yield batch.select([1]).filter(pc.or_(picked, batch.column(0).is_null()))


def _pack_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per distinct set its size, its sketch and a text that has it: packed texts are a third of their hashes."""
    schema = [("node", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary()), ("packed", pa.binary())]
    for batch in _parts(batches):
        texts = _texts(batch.column(0))
        sets = {_node(own): (own, text) for own, text in zip(shingle_sets(texts, words), texts) if len(own)}
        columns = zip(*((node, len(own), _sketch(own), zlib.compress(text, 1)) for node, (own, text) in sets.items()))
        yield _batch(schema, columns if sets else ([], [], [], []))


def _compare(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets are similar; each text is read once per part."""
    for batch in _parts(batches):
        a, b, one, other = (column.to_pylist() for column in batch.columns)
        texts = dict(zip(a + b, one + other))
        sets = dict(zip(texts, shingle_sets([zlib.decompress(t) for t in texts.values()], words)))
        similar = []
        for x, y in zip(map(sets.get, a), map(sets.get, b)):
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int((y[at] == x).sum())
            similar.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))


def _blocks(member: DataFrame, packed: DataFrame) -> DataFrame:
    """Each group's outsiders and all its members in blocks of bounded size, every block of the one with every block of the other."""
    member = member.join(packed.select("node", "size"), "node").withColumn("out", F.col("root") != F.col("main"))
    cuts = member.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("out"), F.col("size"))) / BLOCK_SHINGLES).alias("out_blocks"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"),
    )
    member = member.join(cuts, "group").withColumn("draw", F.xxhash64("node"))
    ones = member.where("out").select("group", "node", "root", "out", F.expr("pmod(draw, out_blocks)").alias("i"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("j"))
    others = member.select("group", "node", "root", F.lit(False).alias("out"), F.explode(F.expr("sequence(0, out_blocks - 1)")).alias("i"), F.expr("pmod(draw, blocks)").alias("j"))
    return ones.union(others).join(packed.select("node", "size", "sketch"), "node")


def _compare_blocks(block: pa.Table) -> pa.Table:
    """Pairs of an outsider and another set whose sketches do not rule a link out."""
    node, root, out, size = (block.column(c).to_numpy() for c in ("node", "root", "out", "size"))
    sketches = block.column("sketch").to_pylist()
    width = np.array([len(s) for s in sketches])
    found = [np.zeros((0, 2), np.int64)]
    for w in np.unique(width[out]):
        for v in np.unique(width[~out]):
            ones, others = np.flatnonzero(out & (width == w)), np.flatnonzero(~out & (width == v))
            for k, apart in zip(ones, _bits_apart([sketches[k] for k in ones], [sketches[k] for k in others])):
                near = node[others[_may_be_similar(apart, size[k] + size[others]) & (root[others] != root[k])]]
                found.append(np.stack((np.full(len(near), node[k]), near), axis=1))
    pairs = np.concatenate(found)
    return pa.table({"x": pairs[:, 0], "y": pairs[:, 1]})


def near_copies(docs: DataFrame, work: Workspace, *, words: int = WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of similar texts
    lead to, the document itself included.  Ids must be integers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sets = texts.mapInArrow(
        lambda batches: _read_sets(batches, words),
        "doc_id long, n_shingles long, node long, common array<long>, counts array<long>",
    )
    sets = work.store(sets, "sets")

    # At most 1 / COMMON_SHARE times the mean set size, however many documents there are.
    least = max(COMMON_LEAST, COMMON_SHARE * sets.count())
    often = (
        sets.where("common IS NOT NULL").select(F.inline(F.arrays_zip("common", "counts")))
        .groupBy("common").agg(F.sum("counts").alias("n")).where(F.col("n") >= least)
    )
    common = np.sort(np.array([r.common for r in often.select("common").collect()], dtype=np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast(common)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = texts.select("text").mapInArrow(
        lambda batches: _sign(batches, words, shared.value, 3 * partitions),
        "bucket int, nodes binary, counts binary, signatures binary",
    )
    groups = signed.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_match, "group long, node long")
    groups = work.store(groups.distinct(), "groups")

    # The sets of all nodes in a group, each from one document that has it.
    wanted = sets.join(groups.select("node").distinct(), "node", "left_semi")
    wanted = work.store(wanted.groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "wanted")
    # Whole texts are picked where they are read, by a filter of ids, instead of being shuffled to a join.
    # It may let a few more through.  A text may occur in rows without an id only, so those are all taken.
    chosen = spark.sparkContext.broadcast(_id_filter(wanted.where("doc_id IS NOT NULL"), wanted.count()))
    hashed = texts.select(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).alias("hash"), "text")
    packed = hashed.mapInArrow(
        lambda batches: _pack_sets(_picked(batches, chosen.value), words), "node long, size long, sketch binary, packed binary"
    )
    packed = work.store_by(packed.dropDuplicates(["node"]), "packed", "node")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are links: sizes are compared first, then sketches, so that few whole texts travel."""
        one = packed.select(F.col("node").alias("a"), F.col("size").alias("size_a"))
        other = packed.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("other"))
        alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILAR
        both = pairs.join(one, "a").join(other, "b").where(alike)
        near = both.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "other")
        near = near.join(packed.select(F.col("node").alias("a"), F.col("sketch").alias("one")), "a")
        near = work.store(near.mapInArrow(_sift, "a long, b long"), f"{name}-near")
        one = packed.select(F.col("node").alias("a"), F.col("packed").alias("one"))
        other = packed.select(F.col("node").alias("b"), F.col("packed").alias("other"))
        both = near.join(one, "a").join(other, "b")
        return both.select("a", "b", "one", "other").mapInArrow(lambda batches: _compare(batches, words), "a long, b long")

    # The least changed copy of a family agrees with the others on most parts, so it is in the most and
    # largest groups.  Groups with the same such hub are one from here on, as their members mostly agree.
    weights = (
        groups.join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "group")
        .groupBy("node").agg(F.sum("size").alias("weight"))
    )
    hubs = groups.join(weights, "node").groupBy("group").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    groups = work.store(groups.join(hubs, "group").select(F.col("hub").alias("group"), "node").distinct(), "hubs")
    work.drop("groups")
    stars = groups.where("group <> node").select(F.least("group", "node").alias("a"), F.greatest("group", "node").alias("b"))
    tried = work.store(stars.distinct(), "tried")
    links = work.store(similar(tried, "links"), "links")
    roots = work.store(component_roots(links, work, "round-1"), "roots-1")

    def mixed(turn: int) -> DataFrame:
        """Members of groups that still hold several components, with the group's main component."""
        member = groups.join(roots, "node", "left").select("group", "node", F.coalesce("root", "node").alias("root"))
        main = (
            member.groupBy("group", "root").count()
            .groupBy("group").agg(F.sum("count").alias("members"), F.count(F.lit(1)).alias("n"), F.max_by("root", F.struct("count", "root")).alias("main"))
            # Two members were compared as hub and member.
            .where("n > 1 AND members > 2").drop("n")
        )
        return work.store(member.join(main, "group"), f"mixed-{turn}")

    def untried(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        return ordered.join(tried, ["a", "b"], "left_anti")

    # Where much is outside the main components, compare it with a few of their members, others every turn.
    # Members of one family of copies soon join it, at a cost that grows with their number only.
    left, turn = None, 0
    while True:
        member = mixed(turn)
        outside = member.where("root <> main")
        pairs_left, nodes = outside.agg(F.sum(F.col("members").cast("double")), F.count_distinct("node")).first()
        before, left = left, nodes
        if not left or pairs_left <= FEW * packed.count() or (before is not None and left > 0.9 * before):
            break
        turn += 1
        drawn = F.xxhash64("node", F.pmod("group", F.lit(PIVOTS)), F.lit(turn))
        pivots = member.where("root = main").groupBy("group").agg(F.min_by("node", drawn).alias("y"))
        pairs = work.store(untried(outside.select("group", F.col("node").alias("x")).join(pivots, "group")), f"tried-{turn}")
        links = work.store(links.union(similar(pairs, f"links-{turn}")), f"links-{turn}")
        tried = tried.union(pairs)
        roots = work.store(component_roots(links, work, f"turn-{turn}"), f"roots-{turn + 1}")

    # Whoever is still outside is compared with everyone of another component, a block of sets with a block.
    if left:
        pairs = _blocks(member, packed).groupBy("group", "i", "j").applyInArrow(_compare_blocks, "x long, y long")
        more = work.store(similar(work.store(untried(pairs), "tried-last"), "more-links"), "more-links")
        if not more.isEmpty():
            roots = work.store(component_roots(links.union(more), work, "last"), "roots-last")

    work.drop("packed")
    rows = sets.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")
    )
    least_id = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("low"))
    return rows.join(least_id, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id")
    )
