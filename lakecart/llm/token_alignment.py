"""Aligning the tokens of a byte-level and a word-piece vocabulary.

Both vocabularies cut the same bytes.  Where tokens of both end together, the
text falls into groups; a token of one vocabulary is linked with every token
of the other in its group.  Over a corpus, the documents that hold a pair of
ids linked tell which ids stand for each other.

Groups come from interval coalescing: all tokens of both sides are sorted by
start, the running maximum of their ends is taken, and a group breaks where a
start reaches that maximum.  Words never share tokens (see ``words``), so a
task aligns each distinct word once and puts documents together from them.

Defined results: texts that are NULL or empty, or that a vocabulary does not
give back byte for byte (such as those holding U+2581), have no tokens; rows
that repeat an id, or have none, are documents of their own; an empty table
gives no rows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, filterfalse, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import byte_tokenizer, cut
from lakecart.session import Workspace

# Pairs that make up at least one part in FREQUENT of all are at most FREQUENT by number.
FREQUENT = 200_000
# Characters of text whose new words are aligned together, and words that are put together at once.
RUN = 1 << 21
WORDS = 1 << 16
# Words that a Python worker remembers.
HELD = 200_000

_NO_WORDS = np.zeros(0, dtype=np.int64)


class Vocabulary(NamedTuple):
    """The bytes of every token, and a function giving the ids of each word."""

    token_bytes: list[bytes]
    lengths: np.ndarray
    encode: object


def _vocabulary(token_bytes: list[bytes], encode) -> Vocabulary:
    return Vocabulary(token_bytes, np.array([len(b) for b in token_bytes], dtype=np.int64), encode)


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary; its entries write each byte as one printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    tokenizer = byte_tokenizer(path, True)
    entries = sorted(tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda e: e[1])

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    token_bytes = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for entry, at in entries:
        token_bytes[at] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
    return _vocabulary(token_bytes, encode)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A word-piece vocabulary that writes spaces as U+2581 and unknown characters as bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(words: list[str]) -> list[list[int]]:
        # The model puts a space before each text.  No piece joins it, or a word, with a line feed.
        return [ids[2:] for ids in model.encode(["\n" + w for w in words], num_threads=1)]

    return _vocabulary(
        [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ],
        encode,
    )


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, numbered by position; intervals that overlap share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), dtype=np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty_like(breaks)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``counts`` items from ``first`` on: each item's run and its place."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _fold(high: np.ndarray, low: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the weights of equal ``(high, low)``; sorted."""
    if not len(high):
        return high, low, weights
    order = np.argsort(high * (int(low.max()) + 1) + low)
    high, low = high[order], low[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return high[first], low[first], np.add.reduceat(weights[order], first)


class Words:
    """The words met so far, numbered, with the alignment of their tokens."""

    _COLUMNS = ("whole", "n_a", "n_b", "n_groups", "n_pairs", "pairs", "links")

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.marked = [f"{i}{mark}" for i in range(max(len(a.lengths), len(b.lengths))) for mark in ("", ";", "|", ",")]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        for column in self._COLUMNS:
            setattr(self, column, _NO_WORDS)

    def number(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as the numbers of its words; new ones are aligned."""
        if len(self.numbers) > HELD:
            self.forget()
        numbers, known = self.numbers, len(self.numbers)
        own = []
        for text in texts:
            words = cut(" " + text) if text else []
            for w in filterfalse(numbers.__contains__, words):
                numbers.setdefault(w, len(numbers))
            own.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        self._learn(list(islice(numbers, known, None)))
        return own

    def _learn(self, words: list[str]) -> None:
        whole = np.ones(len(words), dtype=np.int64)
        ids: list[list[np.ndarray]] = [[], []]
        counts: list[list[int]] = [[], []]
        for at in range(0, len(words), 4096):
            some = words[at : at + 4096]
            both = [v.encode(some) for v in (self.a, self.b)]
            if not self._same(some, both):
                for k in range(len(some)):
                    if not self._same(some[k : k + 1], [own[k : k + 1] for own in both]):
                        whole[at + k] = 0
                        both[0][k] = both[1][k] = []
            for side, own in enumerate(both):
                counts[side] += map(len, own)
                ids[side].append(np.fromiter(chain.from_iterable(own), dtype=np.int64))
        tokens = [np.concatenate([_NO_WORDS, *own]) for own in ids]
        self._align(whole, tokens, *(np.array(c, dtype=np.int64) for c in counts))

    def _same(self, words: list[str], both: list[list[list[int]]]) -> bool:
        """Whether both sides give the words back byte for byte."""
        text = "".join(words).encode()
        return all(
            b"".join(map(v.token_bytes.__getitem__, chain.from_iterable(own))) == text for v, own in zip((self.a, self.b), both)
        )

    def _align(self, whole: np.ndarray, tokens: list[np.ndarray], n_a: np.ndarray, n_b: np.ndarray) -> None:
        split = len(tokens[0])
        ids, side = np.concatenate(tokens), np.repeat([0, 1], [split, len(tokens[1])])
        lengths = [v.lengths[own] for v, own in zip((self.a, self.b), tokens)]
        ends = np.concatenate([np.cumsum(own) for own in lengths])
        group = coalesce(ends - np.concatenate(lengths), ends)
        word = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (n_a, n_b)])
        word_of = np.zeros(int(group.max()) + 1 if len(group) else 0, dtype=np.int64)
        word_of[group] = word

        # Groups as text: ids of one side joined by commas, sides by a bar, groups by a semicolon.
        order = np.argsort(2 * group + side, kind="stable")
        group_, side_, word_ = group[order], side[order], word[order]
        after = np.zeros(len(order), dtype=np.int64)
        after[:-1] = np.where(
            word_[1:] != word_[:-1], 0, np.where(group_[1:] != group_[:-1], 1, np.where(side_[1:] != side_[:-1], 2, 3))
        )
        text = list(map(self.marked.__getitem__, (4 * ids[order] + after).tolist()))
        last = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(text[i:j]) for i, j in zip([0, *last], last)]

        # Links: each distinct id of one side with each of the other, and how often.
        ga, ia, ca = _fold(group[:split], tokens[0], np.ones(split, dtype=np.int64))
        gb, ib, cb = _fold(group[split:], tokens[1], np.ones(len(tokens[1]), dtype=np.int64))
        per_group = np.bincount(gb, minlength=len(word_of))
        row, at = _spread((np.cumsum(per_group) - per_group)[ga], per_group[ga])
        of_word, pairs, links = _fold(word_of[ga][row], ia[row] * len(self.b.lengths) + ib[at], ca[row] * cb[at])
        n_groups, n_pairs = (np.bincount(w, minlength=len(whole)) for w in (word_of, of_word))
        for column, more in zip(self._COLUMNS, (whole, n_a, n_b, n_groups, n_pairs, pairs, links)):
            setattr(self, column, np.concatenate([getattr(self, column), more]))


@cache
def _words(byte_file: str, piece_file: str) -> Words:
    """Kept while the Python worker lives, so later tasks find the words known."""
    return Words(byte_vocabulary(byte_file), piece_vocabulary(piece_file))


def align_texts(texts: list[str], known: Words) -> Iterator[tuple]:
    """Token, group and link counts, digest of the groups, linked id pairs and their links, per text."""
    own = [w if known.whole[w].all() else _NO_WORDS for w in known.number(texts)]
    first_pair = np.cumsum(known.n_pairs) - known.n_pairs
    sizes = np.cumsum([len(w) for w in own])
    at = 0
    while at < len(own):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + WORDS, side="right")))
        some = own[at:end]
        doc = np.repeat(np.arange(len(some)), [len(w) for w in some])
        doc, word, times = _fold(doc, np.concatenate(some), np.ones(len(doc), dtype=np.int64))
        counts = [np.bincount(doc, times * n[word], len(some)).astype(np.int64).tolist() for n in (known.n_a, known.n_b, known.n_groups)]
        row, place = _spread(first_pair[word], known.n_pairs[word])
        of_doc, pairs, links = _fold(doc[row], known.pairs[place], known.links[place] * times[row])
        last = np.searchsorted(of_doc, np.arange(len(some)), side="right").tolist()
        for n_a, n_b, n_groups, words, i, j in zip(*counts, some, [0, *last], last):
            groups = ";".join(map(known.groups.__getitem__, words.tolist()))
            digest = hashlib.sha256(groups.encode()).hexdigest() if len(words) else ""
            yield n_a, n_b, n_groups, int(links[i:j].sum()), digest, pairs[i:j], links[i:j]
        at = end


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document its aligned tokens: counts, a digest of the groups, and linked id pairs.

    A pair is ``a_id * size + b_id`` for ``size`` pieces in the second
    vocabulary; ``links`` says how many occurrences it links.  The files are
    paths on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    longs = pa.list_(pa.int64())
    types = [pa.int64()] * 4 + [pa.string(), longs, longs]
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_file, piece_file)
        for batch in batches:
            texts: list[str] = []
            length = at = 0
            for k in range(batch.num_rows):
                texts.append(batch.column(2)[k].as_py() or "")
                length += len(texts[-1])
                if length >= RUN or k == batch.num_rows - 1:
                    columns = zip(*align_texts(texts, words))
                    kept = [batch.column(c).slice(at, len(texts)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, *(pa.array(c, t) for c, t in zip(columns, types))], ["row", "doc_id", *names]
                    )
                    texts, length, at = [], 0, k + 1

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        align,
        f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
        " pairs array<long>, links array<long>",
    )


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, work: Workspace) -> DataFrame:
    """Add to each document how its links fare over the corpus.

    A pair of ids counts once per document that holds it linked.  ``n_best``
    is how many of a document's links have the highest count of their byte
    token, ties included; ``count_sum`` adds the counts of all its links.
    """
    aligned = work.store(aligned_tokens(docs, byte_file, piece_file), "aligned")
    size = F.lit(len(piece_vocabulary(piece_file).lengths))
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = work.store(counts.withColumn("a_id", F.floor(F.col("pair") / size)), "counts")
    highest = counts.groupBy("a_id").agg(F.max("n").alias("highest"))
    pairs = counts.join(highest, "a_id").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    pairs = work.store(pairs, "pairs")

    total = pairs.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(pairs.where(F.col("n") * FREQUENT >= total))
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links")
    )
    others = linked.join(often.select("pair"), "pair", "left_anti").join(pairs, "pair")
    sums = (
        linked.join(often, "pair")
        .unionByName(others)
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("best")).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
