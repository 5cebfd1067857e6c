import random
import re

import numpy as np
import pytest

from lakecart.llm import near_copies as nc
from lakecart.llm.links import component_roots
from lakecart.session import Workspace

SCHEMA = "doc_id long, text string, node string, n_shingles string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(least.get(find(k), i), i)
    return sorted((i, len(s), least[find(k)]) for k, (i, s) in enumerate(sets))


def made_up_corpus(seed):
    """Families of edited copies of all sizes around the threshold, and a passage that many texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(40)]
    rows = [(1, None), (2, " \n"), (3, "One"), (4, "oNE"), (5, "a b c"), (6, "a\tb  c"), (7, "É b c d e"), (8, "é b c d e")]
    for family in range(25):
        base = [word() for _ in range(rng.choice([6, 9, 15, 30, 80, 300]))]
        for _ in range(rng.randint(1, 8)):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.3:
                text = text[: rng.randint(len(text) * 2 // 3, len(text))]
            rows.append((len(rows) + 100, " ".join(text)))
    for _ in range(40):
        rows.append((len(rows) + 100, " ".join(passage + [word() for _ in range(rng.randint(5, 60))])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, few", [(1, nc.FEW), (2, 0)])
def test_components_match_brute_force(spark, monkeypatch, seed, few):
    monkeypatch.setattr(nc, "FEW", few)
    rows = made_up_corpus(seed)
    rows += rows[:3] + [(rows[3][0], "another text below a repeated id, which is a text of its own")]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    got = nc.near_copies(docs, Workspace(spark, "near")).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        size = int(rng.integers(1, 60))
        own = np.unique(nc.mix(rng.integers(0, 1 << 62, size).astype(np.uint64)))
        more = nc.mix(rng.integers(0, 1 << 62, size).astype(np.uint64))
        lost = int(rng.integers(0, size // 7 + 2))
        other = np.unique(np.concatenate([rng.permutation(own)[lost:], more[: int(rng.integers(0, size // 4 + 2))]]))
        common = np.sort(rng.permutation(own)[: int(rng.integers(0, size + 1))])
        both = len(np.intersect1d(own, other))
        if both and 100 * both >= 75 * (len(own) + len(other) - both):
            assert len(np.intersect1d(nc.signatures(own, common), nc.signatures(other, common)))


def test_empty_table(spark):
    assert nc.near_copies(spark.createDataFrame([], SCHEMA), Workspace(spark, "near")).count() == 0


def test_rows_without_an_id_link_others(spark):
    # Made-up texts; the first and the last are similar to the middle one only.
    texts = [" ".join(f"w{i}" for i in range(start, start + 100)) for start in (0, 10, 20)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in zip((1, None, 2), texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in nc.near_copies(docs, Workspace(spark, "near")).collect()}
    assert got == {1: 1, None: 1, 2: 1}


def test_long_chains_and_stars_form_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000 + i, 999) for i in range(50)] + [(5000, 5000)]
    roots = component_roots(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "links"))
    got = {r.node: r.root for r in roots.collect()}
    assert got == {i: 0 for i in range(61)} | {999 + i: 999 for i in range(51)}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(7)
    for size, other, shared in [(1, 1, 0), (1, 1, 1), (3, 40, 3), (400, 390, 330), (5000, 3000, 2900)]:
        pool = rng.integers(0, 1 << 63, size + other - shared, dtype=np.uint64)
        one, two = pool[:size], pool[size - shared :]
        apart = next(nc._bits_apart([nc._sketch(one)], [nc._sketch(two)]))[0]
        assert apart <= len(np.setxor1d(one, two))
        assert apart == 0 or shared != size or size != other


def test_texts_are_picked_where_they_are_read(spark):
    ids = spark.range(0, 50_000, 7).toDF("doc_id")
    chosen = nc._id_filter(ids, ids.count())
    texts = spark.range(50_000).selectExpr("xxhash64(id) AS hash", "CAST(id AS string) AS text").union(spark.sql("SELECT NULL, 'no id'"))
    got = {r.text for r in texts.mapInArrow(lambda batches: nc._picked(batches, chosen), "text string").collect()}
    assert got >= {str(k) for k in range(0, 50_000, 7)} | {"no id"}
    assert len(got) < 50_000 * 0.25


def test_joins_do_not_shuffle_packed_texts(spark):
    work = Workspace(spark, "test")
    packed = work.store_by(spark.range(1000).selectExpr("id AS node", "repeat('x', 100) AS packed").dropDuplicates(["node"]), "packed", "node")
    pairs = work.store(spark.range(500).selectExpr("id AS node", "id + 1 AS other"), "pairs")
    joined = pairs.hint("merge").join(packed, "node")
    assert joined.count() == 500
    assert joined._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    work.drop("packed")
