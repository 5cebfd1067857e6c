import hashlib
import random
from collections import Counter

import pytest

from lakecart.llm.repeats import without_repeats
from lakecart.llm.suffixes import longest_shared, prefix_groups
from lakecart.session import Workspace

SCHEMA = "doc_id long, text string, digest string, n_bytes string"


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if count[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_corpus(seed):
    """Random texts that share passages of lengths around the limit, with periodic stretches and copies."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abé \n", k=n))
    passages = [text(n) for n in (30, 39, 40, 41, 60, 90, 200)] + ["ab" * 40, "x" * 70]
    rows = [(1, None), (2, ""), (3, "short"), (4, "y" * 41), (5, "z" * 40)]
    for k in range(120):
        rows.append((k + 10, "".join(rng.choice([text(rng.randint(0, 50)), rng.choice(passages)]) for _ in range(rng.randint(1, 7)))))
    return rows + rows[20:24] + [(999, rows[30][1])]


@pytest.mark.parametrize("together", [50_000, 3])
def test_removed_bytes_match_brute_force(spark, together):
    rows = made_up_corpus(together)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    got = without_repeats(docs, Workspace(spark, "repeats"), length=40, core=16, together=together).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows, 40)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA), Workspace(spark, "repeats")).count() == 0


def test_deep_shallow_sorting_finds_the_longest_shared_prefixes():
    rng = random.Random(7)
    for _ in range(200):
        texts = [b"start" + bytes(rng.choices(b"ab", k=rng.randint(0, 12))) * rng.randint(1, 12) for _ in range(rng.randint(2, 12))]
        shared = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        want = {k: max(shared(t, o) for j, o in enumerate(texts) if j != k) for k, t in enumerate(texts)}
        got = dict(longest_shared(list(enumerate(texts)), 5, 70))
        assert got == {k: n for k, n in want.items() if n >= 70}
        for length, members in prefix_groups(texts):
            assert min(shared(texts[a], texts[b]) for a in members for b in members if a != b) == length
