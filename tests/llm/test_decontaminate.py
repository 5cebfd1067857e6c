from lakecart.llm.decontaminate import benchmark_leaks
from lakecart.session import Workspace

# Made-up questions and documents.
ITEMS = [
    (1, "A farmer named Tom has 12 apples and gives 5 of the apples to Anna before lunch. How many does Tom keep?"),
    (2, "which river flows past the old mill town"),
    (3, "short one"), (4, None), (None, "which river flows past the old mill town"),
]
FILLER = "nothing in this sentence has to do with any of the questions asked elsewhere today. "
DOCS = {
    10: FILLER + ITEMS[0][1],  # verbatim
    11: FILLER + "a farmer named Eve has 7 apples and gives 3 of the apples to Ben before lunch. How many does Eve keep?",
    12: "a farmer named Eve has 7 apples and gives 3 of the apples to Ben before lunch. How many does Kim keep?",
    13: FILLER * 50, 14: "", 15: None,
    16: "WHICH river flows past\nthe old, mill town? " + FILLER,
    17: "a farmer named Tom has 12 apples and then something else happens to all of them in the end",
}


def leaks(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id long, length int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, items, Workspace(spark, "leaks")).collect()}


def test_verbatim_and_reparameterised_questions_are_found(spark):
    got = leaks(spark, [(i, t, 0, 0) for i, t in DOCS.items()] + [(None, ITEMS[0][1], 0, 0)], ITEMS)
    # 12 gives one person of the question two names, so less than half of the windows may stay.
    assert set(got) - {(12, 1)} == {(10, 1), (11, 1), (16, 2)}
    assert got[10, 1].share == 1 and not got[10, 1].reworded_slots
    assert got[11, 1].reworded_slots


def test_repeated_rows_and_empty_tables(spark):
    assert set(leaks(spark, [(10, DOCS[10], 0, 0)] * 2, ITEMS * 2)) == {(10, 1)}
    assert not leaks(spark, [], ITEMS)
    assert not leaks(spark, [(10, DOCS[10], 0, 0)], [])


# Made-up questions again; every document rewords one of them or changes its capitals.
APPLES = "Tom has 12 apples. Tom gives 5 to Anna. How many apples does Tom keep?"


def found(spark, item, *texts):
    got = leaks(spark, [(i, t, 0, 0) for i, t in enumerate(texts)], [(1, item)])
    return {i: r.reworded_slots for (i, _), r in got.items()}


def test_names_count_wherever_they_stand(spark):
    reworded = APPLES.replace("Tom", "Eve").replace("Anna", "Ben").replace("12", "7").replace("5", "3")
    texts = [reworded, reworded.replace(". ", ".\n"), APPLES.replace("12", "9").lower(), APPLES.replace("12", "9").upper(), FILLER]
    assert found(spark, APPLES, *texts) == {0: True, 1: True, 2: True, 3: True}
    farmer = ITEMS[0][1]
    texts = [farmer.lower(), farmer.upper(), farmer.title(), DOCS[11].lower()]
    assert found(spark, farmer, *texts) == {0: False, 1: False, 2: False, 3: True}
    assert found(spark, "which river flows past the 5 old mills", FILLER + "Which river flows past the 7 old mills?") == {0: True}
    assert found(spark, "She pays $12 for the pens and $5 for ink", "She pays $9 for the pens and $4 for ink") == {0: True}


def test_numbers_may_coincide(spark):
    boxes = "A shop sells 3 boxes of 3 pens each day. How many pens does it sell in all?"
    assert found(spark, boxes, boxes.replace("3 boxes of 3", "4 boxes of 6")) == {0: True}
    fruit = "There are 12 apples and 5 pears in the bowl. How many more apples than pears are there?"
    assert found(spark, fruit, fruit.replace("12", "7").replace("5", "7")) == {0: True}


def test_questions_of_mostly_numbers_are_found_when_copied(spark):
    sums = "What is 12 + 5 * 3 - 7?"
    assert found(spark, sums, FILLER + sums, sums.upper(), "What is 1 + 2 * 4 - 8?") == {0: False, 1: False}


def test_every_text_of_an_item_is_searched_for(spark):
    # Made-up questions that share an id.
    questions = ["Which of the seven rivers in the valley runs north all year?", "Why does the old mill by the lake stand still in winter?"]
    benchmark = spark.createDataFrame([(1, q) for q in [*questions, questions[0], None]], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"Some notes first. {q} And some after.") for k, q in enumerate(questions)], "doc_id long, text string")
    found = benchmark_leaks(docs, benchmark, Workspace(spark, "leaks")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.share, r.reworded_slots) for r in found] == [(0, 1, 1.0, False), (1, 1, 1.0, False)]
