"""Token counts equal the tokenizer's own on whole texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from lakecart.llm import token_counts as counting
from lakecart.llm.jobs import count_tokens, vocabulary
from lakecart.llm.words import cut
from lakecart.session import Workspace

# Made-up pieces of text: odd white space, control characters, marks of the vocabulary and other scripts.
PIECES = [
    " ", " ", " ", "\n", "\t", "\r", "\xa0", "\x85", "\x1c", " ", "　", "​", "\x00", "a", "foo", "Hello",
    "'s", "'", "!", ";", ")", "1", "23", "é", "é", "中文", "😀", "<|endoftext|>", "<s>", "▁", "x" * 70,
]


def odd_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))


def counted(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_words_add_up_to_the_text_and_share_no_tokens(tokenizer):
    for text in odd_texts(3000, seed=1):
        assert "".join(cut(text)) == text
        assert sum(counted(tokenizer, w) for w in cut(text)) == counted(tokenizer, text)


@pytest.mark.parametrize("frequent", [counting.FREQUENT, 20])
def test_counts_match_the_tokenizer(spark, tokenizer, monkeypatch, frequent):
    # With few frequent words, most are looked up by the join.
    monkeypatch.setattr(counting, "FREQUENT", frequent)
    texts = [*odd_texts(300, seed=2), None, "", " ", "same words twice", "same words twice", "word " * 30_000, "y" * 200_000]
    rows = [(k // 2 if k % 7 else None, text, "x", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, tokens int").repartition(5)
    got = counting.token_counts(docs, vocabulary("byte_bpe_50k.json"), Workspace(spark, "counts"), limit=20)
    wanted = [(d, len((t or "").encode()), n := counted(tokenizer, t), n > 20) for d, t, *_ in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert counting.token_counts(docs, vocabulary("byte_bpe_50k.json"), Workspace(spark, "counts")).count() == 0


def test_job_counts_every_document(spark, odd, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = count_tokens(spark, odd).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {d: counted(tokenizer, t) for d, t in texts.items()}
