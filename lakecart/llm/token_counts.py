"""Token counts of documents, with every distinct word tokenised once.

1. Words are counted over all documents, and each distinct one is tokenised a
   single time, wherever and however often it occurs.
2. Documents look their words up.  The most frequent words, at most
   ``FREQUENT`` by number, go to every task as a table.  The other words of a
   document join theirs by shuffle; none of them makes up more than about one
   part in ``FREQUENT`` of all text, so no task gets a hot key.
3. Counts are summed per document.  Token ids are never kept.

Words longer than ``LONG`` characters hardly ever repeat and would make large
keys; they are tokenised where they stand.

Defined results: NULL and empty text has no bytes and no tokens; rows that
repeat an id, or have none, are counted one by one; an empty table gives no
rows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import filterfalse, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import byte_tokenizer, cut
from lakecart.session import Workspace

FREQUENT = 300_000
LONG = 64
# Tokens that a document may have before it counts as over the limit.
LIMIT = 512
# Distinct words that a task holds before it hands their counts on.
HELD = 300_000


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counts() -> pa.RecordBatch:
        rows = [(w, n) for w, n in seen.items() if len(w) <= LONG]
        seen.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"]
        )

    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update(cut(text.as_py() or ""))
            if len(seen) > HELD:
                yield counts()
    yield counts()


def word_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct ``word`` of up to ``LONG`` characters, its uses ``n`` and its ``tokens``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer, False).encode_batch_fast
        for batch in batches:
            words = batch.column(0).to_pylist()
            tokens = [len(e) for at in range(0, len(words), 4096) for e in encode(words[at : at + 4096], add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], ["word", "n", "tokens"])

    words = docs.select("text").mapInArrow(_tally, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).mapInArrow(count, "word string, n long, tokens long")


def _least_frequent(words: DataFrame) -> int:
    """The least ``n`` that counts as frequent, so that at most ``FREQUENT`` words do."""
    # A few hundred steps, however large the counts.
    step = F.floor(F.log2("n") * 8).alias("step")
    least, taken = 1 << 62, 0
    for row in words.groupBy(step).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        taken += row.words
        if taken > FREQUENT:
            break
        least = row.least
    return least


def token_counts(docs: DataFrame, tokenizer: str, work: Workspace, *, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer`` is the path of a byte-level vocabulary on every executor.
    """
    words = work.store(word_tokens(docs, tokenizer), "words")
    least = _least_frequent(words)
    often = words.where(F.col("n") >= least).select("word", "tokens")
    known = docs.sparkSession.sparkContext.broadcast({r.word: r.tokens for r in often.toLocalIterator()})

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        tokenised = byte_tokenizer(tokenizer, False).encode
        for batch in batches:
            sums, others = [], []
            for text in batch.column(3):
                own = cut(text.as_py() or "")
                rest = list(filterfalse(table.__contains__, own))
                long = [w for w in rest if len(w) > LONG]
                sums.append(
                    sum(map(table.get, own, repeat(0)))
                    + sum(len(tokenised(w, add_special_tokens=False)) for w in long)
                )
                others.append([w for w in rest if len(w) <= LONG] if long else rest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64()), pa.array(others, pa.list_(pa.string()))],
                ["row", "doc_id", "n_bytes", "tokens", "others"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    ).mapInArrow(look_up, f"row long, doc_id {id_type}, n_bytes long, tokens long, others array<string>")
    # Row numbers are stored once, so both sides of the last join agree on them.
    counted = work.store(counted, "documents")
    others = (
        counted.select("row", F.explode("others").alias("word"))
        .join(words.where(F.col("n") < least).select("word", F.col("tokens").alias("more")), "word")
        .groupBy("row")
        .agg(F.sum("more").alias("more"))
    )
    n_tokens = F.col("tokens") + F.coalesce("more", F.lit(0))
    return counted.drop("others").join(others, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )
