"""Removing passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that starts somewhere
else as well.  To find all such strings without sorting every suffix of the
corpus, each window of that length is given to an anchor: the stretch of
``CORE`` bytes with the smallest hash inside it.  Equal windows choose equal
anchors, so only windows of anchors with equal bytes can be equal.

1. Each text is read once and gives its anchors: a hash of the core, and a
   hash of everything its windows cover (the span).
2. Spans that occur twice are repeated as a whole.  This settles copied texts
   and the inside of copied passages by counting narrow rows.
3. Where cores agree but spans differ, near the ends of repeated passages, the
   distinct spans are brought together and their suffixes sorted, shallow with
   a multikey quicksort and deep with blind tries, to find how far they agree.
   Suffixes start only where spans part to the left; others lie inside a match
   that starts earlier.
4. What was found is merged and cut out of each text.

A core with very many distinct spans is not sorted in one task: there, every
window is hashed and counted instead, which needs no group to meet.

Texts are UTF-8 bytes and never matched across documents.  Equal texts are
worked on once.  Defined results: NULL counts as empty; a text shorter than
``LENGTH`` stays whole; rows repeating an id are documents of their own, so a
repeated long row is removed wholly in both places; an empty table gives an
empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.shingles import mix, powers
from lakecart.llm.suffixes import longest_shared, prefix_groups
from lakecart.session import Workspace

LENGTH = 400
CORE = 160
# Distinct spans of one core that are still sorted together.
TOGETHER = 50_000

_U64 = np.uint64
_BLOCK = 1 << 19
# Hashes leave room for a place, so that the first of equal cores is chosen.
_PLACE_BITS = 24
_PLACE = _U64((1 << _PLACE_BITS) - 1)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U64(0xD6E8FEB86659FD93))
_ANCHORS = "array<struct<core:long,span:long,start:long,anchor:long,size:long>>"


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which any stretch's hash follows, and the factors that align them."""
    up, down = powers(len(data) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[: len(data)]))), down


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks of that width."""
    n = len(values)
    filled = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled[:n] = values
    rows = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _anchors(data: np.ndarray, ends: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie one behind another: core hash, span hash, first window, anchor, span size."""
    sums, down = _sums(data)
    cores = mix((sums[core:] - sums[:-core]) * down[: len(data) - core + 1])
    place = np.arange(len(cores), dtype=np.uint64)
    chosen = _sliding_min((cores & ~_PLACE) | place, length - core + 1) & _PLACE
    windows = np.arange(len(chosen))
    text = np.searchsorted(ends, windows, side="right")
    inside = windows + length <= ends[text]
    starts = inside & np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(starts)
    counts = np.bincount(np.cumsum(starts)[inside] - 1, minlength=len(first))
    size = counts + length - 1
    anchor = chosen[first].astype(np.int64)
    spans = mix((sums[first + size] - sums[first]) * down[first] + (anchor - first).astype(np.uint64))
    return cores[anchor], spans, first, anchor, size


def _read(batches: Iterable[pa.RecordBatch], length: int, core: int) -> Iterator[pa.RecordBatch]:
    fields = ("core", "span", "start", "anchor", "size")
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        digests = [hashlib.sha256(t).digest() for t in texts]
        # Windows of very long texts are read in parts that overlap by one window.
        parts = []
        for k, text in enumerate(texts):
            if len(text) >= length:
                step = 1 << (_PLACE_BITS - 1)
                parts += [(k, at, text[at : at + step + length - 1]) for at in range(0, len(text) - length + 1, step)]
        found: list[tuple] = []
        while parts:
            block, size = [], 0
            while parts and (not block or size + len(parts[-1][2]) <= _BLOCK):
                block.append(parts.pop())
                size += len(block[-1][2])
            ends = np.cumsum([len(p[2]) for p in block])
            begins = ends - [len(p[2]) for p in block]
            got = _anchors(np.frombuffer(b"".join(p[2] for p in block), np.uint8), ends, length, core)
            text = np.searchsorted(ends, got[2], side="right")
            shift = np.array([p[1] for p in block])[text] - begins[text]
            found.append((np.array([p[0] for p in block])[text], got[0], got[1], got[2] + shift, got[3] + shift, got[4]))
        owner, *columns = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 6
        order = np.argsort(owner, kind="stable")
        offsets = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c[order].view(np.int64)) for c in columns], fields)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), values)],
            ["doc_id", "n_bytes", "sha256", "anchors"],
        )


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the spans asked for."""
    for batch in batches:
        rows = []
        for digest, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            for s in spans:
                rows.append((s["core"], digest, s["start"], s["anchor"] - s["start"], text[s["start"] : s["start"] + s["size"]]))
        names = ["core", "digest", "start", "before", "bytes"]
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _sort_spans(batches: Iterable[pa.RecordBatch], length: int, core: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of spans whose cores agree; rows come ordered by core."""

    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def flush(found):
        names, types = ["digest", "start", "stop"], [pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    found = []
    for _, group in groupby(rows(), key=lambda r: r[0]):
        spans = list(group)
        # Spans that agree to the left of the core for the same distance start a match together.
        for left, members in prefix_groups([s[4][: s[3]][::-1] for s in spans]):
            suffixes = [(k, spans[k][4][spans[k][3] - left :]) for k in members]
            for k, shared in longest_shared(suffixes, left + core, length):
                start = spans[k][2] + spans[k][3] - left
                found.append((spans[k][1], start, start + shared))
        if len(found) > 10_000:
            yield flush(found)
            found = []
    if found:
        yield flush(found)


def _hash_windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, digest, start, _, text in zip(*(c.to_pylist() for c in batch.columns)):
            sums, down = _sums(np.frombuffer(text, np.uint8))
            hashes = mix((sums[length:] - sums[:-length]) * down[: len(text) - length + 1]).view(np.int64)
            starts = pa.array(start + np.arange(len(hashes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest] * len(hashes), pa.binary()), starts, pa.array(hashes)], ["digest", "start", "window"]
            )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated stretches."""
    for batch in batches:
        rows = []
        for digest, text, repeats in zip(*(c.to_pylist() for c in batch.columns)):
            kept, end, spans = [], 0, 0
            for r in sorted(repeats, key=lambda r: r["start"]):
                if r["start"] > end or not spans:
                    kept.append(text[end : r["start"]])
                    spans += 1
                end = max(end, r["stop"])
            kept = b"".join([*kept, text[end:]])
            rows.append((digest, spans, kept))
        names, types = ["digest", "n_spans", "kept"], [pa.binary(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, types)], names)


def without_repeats(
    docs: DataFrame, work: Workspace, *, length: int = LENGTH, core: int = CORE, together: int = TOGETHER,
    with_text: bool = False,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``n_spans`` counts the maximal stretches removed, ``kept_sha256`` is the
    hex digest of what is left.  ``with_text`` adds those bytes as ``kept``
    for documents that lost a part but not all; others are NULL there.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        lambda batches: _read(batches, length, core), f"doc_id {id_type}, n_bytes long, sha256 binary, anchors {_ANCHORS}"
    )
    # Half a digest tells texts apart as well, and goes with every span.
    read = work.store(read, "read").withColumn("digest", F.substring("sha256", 1, 16))
    anchors = read.select("digest", F.inline("anchors"))
    spans = work.store(
        anchors.groupBy("core", "span").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("digest", "start", "anchor", "size")).alias("one")),
        "spans",
    )
    whole = (
        anchors.join(spans.where("n > 1").select("core", "span"), ["core", "span"], "left_semi")
        .select("digest", "start", (F.col("start") + F.col("size")).alias("stop"))
    )

    # Cores with several distinct spans: fetch one example of each span.
    cores = work.store(spans.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "cores")
    asked = spans.join(cores, "core").select("core", "one.*").groupBy("digest").agg(
        F.collect_list(F.struct("core", "start", "anchor", "size")).alias("spans")
    )
    binary = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.where(F.octet_length("text") >= length).select(F.substring(F.unhex(F.sha2(binary, 256)), 1, 16).alias("digest"), binary.alias("text"))
    slices = texts.join(asked, "digest").select("digest", "text", "spans").mapInArrow(
        _slices, "core long, digest binary, start long, before long, bytes binary"
    )
    hot = work.store(cores.where(F.col("kinds") > together).select("core"), "hot")
    sliced = slices if hot.isEmpty() else work.store(slices, "slices")
    sorted_spans = (
        (sliced if hot.isEmpty() else sliced.join(hot, "core", "left_anti"))
        .repartition(partitions, "core").sortWithinPartitions("core")
        .mapInArrow(lambda batches: _sort_spans(batches, length, core), "digest binary, start long, stop long")
    )
    parts = whole.union(sorted_spans)
    if not hot.isEmpty():
        windows = work.store(
            sliced.join(hot, "core", "left_semi").dropDuplicates(["core", "digest", "start"])
            .mapInArrow(lambda batches: _hash_windows(batches, length), "digest binary, start long, window long"),
            "windows",
        )
        often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
        repeated = windows.join(often, "window", "left_semi")
        parts = parts.union(repeated.select("digest", "start", (F.col("start") + length).alias("stop")))

    # Texts that occur twice are gone wholly; the others lose what was found.
    copies = read.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = work.store(copies.select("digest", F.lit(True).alias("copied")), "copies")
    repeats = work.store(
        parts.join(copies, "digest", "left_anti").groupBy("digest").agg(F.collect_list(F.struct("start", "stop")).alias("repeats")),
        "repeats",
    )
    for name in ("spans", "cores", "hot", "slices", "windows"):
        work.drop(name)
    cut = texts.join(repeats, "digest").select("digest", "text", "repeats").mapInArrow(
        _cut, "digest binary, n_spans long, kept binary"
    ).select(
        "digest", "n_spans", F.octet_length("kept").alias("left"), F.sha2("kept", 256).alias("kept_sha256"),
        *(["kept"] if with_text else []),
    )
    nothing = hashlib.sha256(b"").hexdigest()
    done = read.select("doc_id", "n_bytes", "digest", "sha256").join(copies, "digest", "left").join(cut, "digest", "left")
    return done.select(
        "doc_id",
        "n_bytes",
        F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), nothing).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("sha256")))).alias("kept_sha256"),
        *(["kept"] if with_text else []),
    )
