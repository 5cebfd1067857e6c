import os
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from lakecart.llm import packing
from lakecart.llm.packing import pack, plan_packing, tokenised_pieces
from lakecart.session import Workspace

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, piece string")
    pieces = tokenised_pieces(docs, VOCABULARY, size=size, with_ids=True)
    return pack(pieces, Workspace(spark, "packing"), size=size).collect()


def test_documents_come_back_whole_from_gapless_sequences(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["The", "naïve", "<|endoftext|>", "CAFÉ's", "12,5", "ΣΑΣ", "a\x1fb", " x", "日本"], k=rng.randint(0, 60))) for i in range(300)}
    texts[7], texts[8] = None, "word " * 3000
    rows = [(i, t, "x", None) for i, t in texts.items()]
    got = packed(spark, rows, 64)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length * 4 == len(r.ids)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in texts.items():
        parts = sorted(docs[i], key=lambda r: r.piece)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(r.ids) for r in parts) == struct.pack(f"<{len(want)}I", *want), text
        assert [r.start for r in parts] == [64 * k for k in range(len(parts))]
        assert all(r.length == 64 for r in parts[:-1])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // 64) * 1.02 + 1


def test_repeated_null_and_missing_rows(spark):
    got = packed(spark, [(1, "a b", "", ""), (1, "a b", "", ""), (None, "c", "", "")], 8)
    assert sorted((r.offset, r.length) for r in got if r.sequence_id == got[0].sequence_id)[0][0] == 0
    assert len(got) == 3
    assert packed(spark, [], 8) == []


@pytest.mark.parametrize("seed", range(3))
def test_plans_are_close_to_the_lower_bound(seed):
    rng = random.Random(seed)
    histogram = defaultdict(int)
    for _ in range(50_000):
        histogram[min(4096, 1 + int(rng.lognormvariate(6.5, 0.9)))] += 1
    plan = plan_packing(histogram)
    placed = defaultdict(int)
    for length, from_rank, runs, copies, _, _ in plan:
        assert from_rank == placed[length]
        placed[length] += runs * copies
    assert placed == histogram
    sequences = max(first + runs for _, _, runs, _, first, _ in plan)
    assert sequences <= 1.001 * sum(k * n for k, n in histogram.items()) / 4096 + 1


def test_words_share_parts_whatever_their_case_and_punctuation():
    words = packing._Words(VOCABULARY)
    texts = ["Rivière*** rivière&&& RIVIÈRE, rivière's 10", "rivière"]
    want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert list(words.ids(texts)) == [struct.pack(f"<{len(ids)}I", *ids) for ids in want]
    assert set(words.parts) == {"rivière", "***", "&&&", ",", "'s", "0", "1"}


def test_ids_stay_right_when_known_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 50)
    words = packing._Words(VOCABULARY)
    # Made-up texts that repeat some words of earlier ones, with characters that need care.
    rng = random.Random(11)
    pool = [*"abcSTé09 '.,$<|>ΣİḴ½\x1c\x85\xa0", "<|endoftext|>", "<|EndOfText|>", "'S", "'ll", " "]
    texts = ["the same words " + "".join(rng.choices(pool, k=rng.randint(0, 20))) for _ in range(2000)]
    for text, ids in zip(texts, words.ids(texts)):
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == struct.pack(f"<{len(want)}I", *want), text
