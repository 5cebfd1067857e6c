"""Token alignment against a walk over both token lists, one document at a time."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakecart.llm import token_alignment as alignment
from lakecart.llm.jobs import vocabulary
from lakecart.session import Workspace
from tests.llm.test_token_counts import odd_texts

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def test_intervals_that_overlap_share_a_group():
    starts, ends = np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 6, 2, 5, 6])
    assert alignment.coalesce(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]


@pytest.fixture(scope="module")
def groups_of():
    """Groups of a text as pairs of id lists, found by walking along both token lists."""
    tokenizer = Tokenizer.from_file(vocabulary(A))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary(B))

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    lengths = dict(zip(range(50257), alignment.byte_vocabulary(vocabulary(A)).lengths.tolist()))

    def walk(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        if b"".join(map(piece_bytes, b)) != (" " + text).encode():
            return []
        groups, own, at = [], ([], []), [0, 0]
        a, b = iter(a), iter(b)
        while True:
            side = int(at[1] < at[0])
            token = next(b if side else a, None)
            if token is None:
                return groups
            own[side].append(token)
            at[side] += len(piece_bytes(token)) if side else lengths[token]
            if at[0] == at[1]:
                groups.append(own)
                own = ([], [])

    return walk


def expected(texts, walk) -> list[tuple]:
    groups = [walk(t) for t in texts]
    links = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    held = Counter(pair for own in links for pair in own)
    highest: Counter = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    rows = []
    for own, linked in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        rows.append((
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(linked.values()),
            sum(n for (x, y), n in linked.items() if held[x, y] == highest[x]),
            sum(n * held[pair] for pair, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        ))
    return rows


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 10])
def test_matches_a_walk_over_the_tokens(spark, groups_of, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [*odd_texts(400, seed=3), None, "", " ", "the same text", "the same text", "to be or not to be " * 5000, "a" * 3001]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(4)
    got = alignment.align_tokens(docs, vocabulary(A), vocabulary(B), Workspace(spark, "alignment")).orderBy("doc_id")
    assert [tuple(r)[1:] for r in got.collect()] == expected(texts, groups_of)


def test_forgotten_words_change_nothing(groups_of, monkeypatch):
    monkeypatch.setattr(alignment, "HELD", 50)
    words = alignment.Words(alignment.byte_vocabulary(vocabulary(A)), alignment.piece_vocabulary(vocabulary(B)))
    texts = odd_texts(200, seed=4)
    got = [r for at in range(0, 200, 20) for r in alignment.align_texts(texts[at : at + 20], words)]
    assert [r[:3] for r in got] == [r[:3] for r in expected(texts, groups_of)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, vocabulary(A), vocabulary(B), Workspace(spark, "alignment")).count() == 0
