import hashlib

import pytest
from pyspark.sql import functions as F

from lakecart.llm.exact_copies import exact_copies
from lakecart.session import Workspace

SCHEMA = "doc_id long, text string, keep_id string, hash int"
ROWS = [
    (5, "a b", "x", 1), (3, "ab", None, 2), (9, "a  b", "y", 3), (2, "a\tb ", "", 4),  # longest, then smallest id: 2
    (7, None, None, None), (8, " \n", None, None), (6, "", None, 5),  # empty texts: 8 has most characters
    (10, "a b", None, 6),  # a no-break space is not removed
    (11, "same", None, 7), (11, "same", None, 8), (None, "same", None, 9),
]


def expected():
    groups = {}
    for doc_id, text, *_ in ROWS:
        norm = (text or "").translate({ord(c): None for c in " \t\n\v\f\r"})
        groups.setdefault(norm, []).append((-len(text or ""), doc_id is None, doc_id))
    return sorted(
        (str(i), min(g, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(g), hashlib.sha256(n.encode()).hexdigest())
        for n, g in groups.items() for _, _, i in g
    )


@pytest.mark.parametrize("hash_of", [None, lambda text: F.lit(b"one hash for all texts")])
def test_groups_match_a_plain_count_even_when_hashes_collide(spark, hash_of):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    more = {} if hash_of is None else {"hash_of": hash_of}
    got = exact_copies(docs, Workspace(spark, "copies"), **more).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == expected()
    assert sum(r.kept for r in got) == 4
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA), Workspace(spark, "copies")).count() == 0
