"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised and only those longer than a sequence are cut.  What
has to be packed is then fully described by a histogram of piece lengths, at
most one bin per token of a sequence, however many documents there are.  The
packing is planned on that histogram:

1. patterns of two to four lengths that fill a sequence almost exactly are
   enumerated;
2. non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram;
3. the counts are rounded down, and what is left is packed best fit, longest
   first, again by whole patterns.

Each piece then looks up its place by its length and its rank among pieces of
that length.  Ranks are counted within hashed shares of a length and shifted
by the shares before, so one very common length does not meet in one task.

Defined results: NULL text counts as empty, and an empty document is its end
mark alone; rows repeating an id are packed once each; rows with a NULL id are
packed like others; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.session import Workspace

SEQUENCE = 4096
END_ID = 1
# Patterns may leave this share of a sequence empty.
SLACK = 0.002
# Words that a Python worker remembers.
CACHE_WORDS = 1_000_000

_PLAN = "length int, from_rank long, runs long, copies long, first_sequence long, at long"


# What plain Latin text does not have: other scripts and marks, control characters, and special tokens.
_ODD = re.compile(r"[^\t-\r -~\xa0-\xff]|<\|").search
# These are white space to Python, but not to the tokenizer.
_CONTROLS = re.compile("[\x1c-\x1f]").search
_split_between_controls = re.compile("[^\\S\x1c-\x1f]+").split
# Where the vocabulary splits plain words in lower case: endings, letters, single digits, and runs of anything else.
_LETTER, _DIGIT = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
_PARTS = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTER}]+|[{_DIGIT}]|[^{_LETTER}{_DIGIT}]+").findall


def _split(text: str) -> list[str]:
    """Words whose ids, one behind another, are those of the text."""
    if not _ODD(text):
        return text.lower().split()
    return _split_between_controls(text) if _CONTROLS(text) else text.split()


class _Words:
    """Token ids of words, as little-endian 32-bit integers.

    The vocabulary never joins text across white space, so a text's ids are
    those of its words in turn.  It also splits letters from punctuation and
    ignores case, so new words are put together from known parts, and unknown
    parts are encoded many at a time.
    """

    def __init__(self, path: str):
        # A task has one core; threads of its own would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For parts, which are normalised and split already.
        self.part_tokenizer = Tokenizer.from_file(path)
        self.part_tokenizer.normalizer = normalizers.Sequence([])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        self.mark = self.tokenizer.encode("0", add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.parts = {"0": struct.pack("<I", self.mark)}

    def _learn_parts(self, parts: list[str]) -> None:
        # A digit is always a token of its own, and no other part holds this one: it tells them apart.
        runs = [parts[i : i + 256] for i in range(0, len(parts), 256)]
        for run, encoded in zip(runs, self.part_tokenizer.encode_batch_fast([" 0 ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = 4 * np.append(np.flatnonzero(ids == self.mark), len(ids))
            packed, at = ids.tobytes(), 0
            for part, end in zip(run, ends.tolist()):
                self.parts[part] = packed[at:end]
                at = end + 4

    def _learn(self, new: set[str]) -> None:
        lower = {w: w.lower() for w in new if not _ODD(w)}
        # Most words are letters only, and a part as they stand.
        mixed = {w: _PARTS(low) for w, low in lower.items() if not low.isalpha()}
        parts = {low for w, low in lower.items() if w not in mixed}.union(*mixed.values())
        self._learn_parts(list(parts.difference(self.parts)))
        self.known.update({w: self.parts[low] for w, low in lower.items() if w not in mixed})
        self.known.update({w: b"".join([self.parts[p] for p in own]) for w, own in mixed.items()})
        odd = list(new.difference(lower))
        for word, encoded in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, dtype="<u4").tobytes()

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        for at in range(0, len(texts), 256):
            words = [_split(t) for t in texts[at : at + 256]]
            if len(self.known) > CACHE_WORDS:
                self._forget()
            if new := set(chain.from_iterable(words)).difference(self.known):
                self._learn(new)
            yield from (b"".join(map(self.known.__getitem__, own)) for own in words)


@cache
def _words(path: str) -> _Words:
    """Kept while the Python worker lives, so later tasks find the words known."""
    return _Words(path)


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, *, size: int = SEQUENCE, end_id: int = END_ID, with_ids: bool = False,
    remember: bool = True,
) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer`` is the vocabulary file's path on every executor.
    ``with_ids`` adds the piece's ids as packed little-endian 32-bit integers.
    Without ``remember`` a worker gives the memory of known words back after
    each task, which leaves it to other steps of the same session.
    """
    end = struct.pack("<I", end_id)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)
        for batch in batches:
            out: list[tuple] = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.ids(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names) if out else (
                pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)
            )
        if not remember:
            _words.cache_clear()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = [("doc_id", id_type), ("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")]
    fields += [("ids", "binary")] if with_ids else []
    names = [n for n, _ in fields]
    arrow = {"int": pa.int32(), "long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    types = [arrow[t] for _, t in fields]
    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} {t}" for n, t in fields))


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to four lengths (0: none), longest first, that nearly fill a sequence."""
    least = int(size * (1 - SLACK))

    def best(room: np.ndarray) -> np.ndarray:
        at = np.searchsorted(present, room, side="right") - 1
        return np.where(at >= 0, present[np.maximum(at, 0)], 0)

    some = present[np.unique(np.linspace(0, len(present) - 1, 12).astype(int))]
    found = []
    for middle in ([()], [(b,) for b in some], [(b, c) for b in some for c in some if c <= b]):
        for rest in middle:
            first = present[present <= size - sum(rest)]
            last = best(size - sum(rest) - first)
            rows = np.zeros((len(first), 4), dtype=np.int64)
            rows[:, 0], rows[:, 1] = first, last
            for k, length in enumerate(rest):
                rows[:, 2 + k] = length
            found.append(rows[(last > 0) & (rows.sum(1) >= least)])
    rows = -np.sort(-np.concatenate(found), axis=1)
    return np.unique(rows, axis=0)


def _repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to match the histogram.

    Multiplicative updates keep every repeat count at zero or above.
    """
    used = (patterns > 0).astype(float)
    wanted = (counts[patterns] * used).sum(1)
    repeats = np.full(len(patterns), counts.sum() / max(1, len(patterns)) / 3)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), weights=(repeats[:, None] * used).ravel(), minlength=len(counts))
        repeats *= wanted / np.maximum((made[patterns] * used).sum(1), 1e-9)
    return repeats


def plan_packing(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces of a length histogram.

    A row ``(length, from_rank, runs, copies, first_sequence, at)`` puts the
    pieces of that length ranked from ``from_rank`` into ``runs`` sequences
    from ``first_sequence`` on, ``copies`` to each, one behind another from
    offset ``at``.
    """
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    taken = np.zeros_like(counts)
    plan: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0

    def use(pattern: list[tuple[int, int]], runs: int) -> None:
        nonlocal sequences
        at = 0
        for length, copies in pattern:
            plan.append((int(length), int(taken[length]), int(runs), int(copies), sequences, at))
            taken[length] += runs * copies
            counts[length] -= runs * copies
            at += int(length) * int(copies)
        sequences += int(runs)

    def fits(pattern: list[tuple[int, int]]) -> int:
        return min(int(counts[length]) // copies for length, copies in pattern)

    present = np.flatnonzero(counts[:size])
    patterns = _patterns(present, size) if len(present) else np.zeros((0, 4), dtype=np.int64)
    if len(patterns):
        repeats = np.floor(_repeats(patterns, counts)).astype(np.int64)
        for k in np.lexsort((-repeats, -patterns.sum(1))):
            if repeats[k]:
                lengths, copies = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
                pattern = list(zip(lengths.tolist(), copies.tolist()))
                if runs := min(int(repeats[k]), fits(pattern)):
                    use(pattern, runs)

    # Best fit for the rest: the longest piece left, then always the longest that still fits.
    while len(present := np.flatnonzero(counts)):
        room, pattern, high = size, [], len(present)
        while high and room >= present[0]:
            high = min(high, int(np.searchsorted(present, room, side="right")))
            length = int(present[high - 1])
            copies = min(int(counts[length]), room // length)
            pattern.append((length, copies))
            room -= length * copies
            high -= 1
        use(pattern, fits(pattern))
    return plan


def pack(pieces: DataFrame, work: Workspace, *, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``size``."""
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "piece", "ids_crc32"]
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    shared = work.store(shared, "pieces")

    # One row per length and share: small, whatever the number of pieces.
    per_share = shared.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    per_share = work.store(
        per_share.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "shares"
    )
    histogram = {r.length: r.n for r in per_share.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(histogram, size), _PLAN)

    ranked = (
        shared.withColumn("rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1)
        .join(per_share.select("length", "share", "before"), ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    # The plan is bounded by the sequence length, not by the number of documents.
    placed = ranked.join(F.broadcast(plan), "length").where(
        "rank >= from_rank AND rank < from_rank + runs * copies"
    )
    nth = F.col("rank") - F.col("from_rank")
    return placed.select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("at") + (nth % F.col("copies")) * F.col("length")).cast("long").alias("offset"),
    )
