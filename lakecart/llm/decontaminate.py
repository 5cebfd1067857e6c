"""Finding benchmark questions in documents, also when their names and numbers were changed.

Texts become words in lower case, of which numbers, units after numbers and
capitalised names are typed slots.  Windows of eight words are hash-joined
between documents and benchmark items in two readings: with every word as it
stands, so that plain copies never depend on slots, and with slots of one kind
alike.  As a capital letter may open a sentence or begin a name, and documents
may break sentences elsewhere, items offer such words both ways.

Each place where a window agrees is then compared word by word.  Numbers and
units may be others, and names too if a name keeps its partner: where one has
several, the most frequent counts.  A window is held if all its words fit and
at least half are the same.  A document holds an item when it holds enough of
the item's windows; windows of mostly slots are left out of the count where
that gives the larger share.

The benchmark's windows are written to a table first, so Spark knows their
size when it picks the join: they are broadcast only below its threshold.

Defined results: NULL and empty texts hold nothing; items with fewer than
``MIN_WORDS`` words are too short to tell from ordinary text and match
nothing; changed names in lower-case text are found only if the item also has
a window without names; documents repeating an id are read as one; texts that
share an item's id are searched for one by one, and the best match counts; rows
with a NULL id are ignored; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.session import Workspace

WINDOW = 8
MIN_WORDS = 5
# Of an item's windows, the share that a document must hold.
MIN_SHARE = 0.5

UNITS = (
    "%", "€", "$", "£", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "mph", "kmh", "s", "min", "h",
    "inches", "feet", "miles", "metres", "meters", "kilometres", "kilometers", "grams", "kilograms",
    "pounds", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "cents", "dollars", "euros", "degrees", "percent",
)

# A private-use character starts every slot; a letter for its kind and the value follow.
_SLOT = "\ue000"

# Capitalised words inside a sentence, those and others that may be names, and words that may open a sentence.
_INNER = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{L}*+"
_NAMES = r"\p{Lu}(?:(?<=[\p{Ll},;] \p{Lu})|(?=\p{Ll})(?<![\p{L}\p{N}%€$£]\p{Lu}))\p{L}*+"
_OPENERS = r"\p{L}(?<=(?:^|\n|[^\p{L}\p{N}\s'’%€$£]) {0,2}\p{L})\p{L}*+"


def template_words(text: Column, names: str = _NAMES) -> Column:
    """The words of a text in lower case; slots carry their kind and value."""
    # Patterns begin with the rarest character, so most places are passed over at once.
    text = F.replace(text, F.lit(_SLOT), F.lit(" "))
    text = F.regexp_replace(text, names, _SLOT + "m$0")
    text = F.regexp_replace(text, r"[.,:/](?<=\d[.,:/])(?=\d)", "")
    units = "|".join(rf"\Q{u}\E" for u in sorted(UNITS, key=len, reverse=True))
    text = F.regexp_replace(text, rf"(\d(?<!\p{{L}}\d)\d*+)(?: ?({units})(?!\p{{L}}))?", f" {_SLOT}n$1 {_SLOT}u$2 ")
    text = F.replace(text, F.lit(_SLOT + "u "), F.lit(""))
    words = F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}%€$£{_SLOT}]+")
    return F.filter(words, lambda w: w != "")


def _value(word: Column) -> Column:
    """The word as it stands in the text, in lower case."""
    return F.when(word.startswith(_SLOT), F.substring(word, 3, 1 << 30)).otherwise(word)


def _kind(word: Column) -> Column:
    """The word, or for slots only their kind."""
    return F.when(word.startswith(_SLOT), F.left(word, F.lit(2))).otherwise(word)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _starts(words: Column, length: Column) -> Column:
    """Places where a window of ``length`` words starts."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _readings(window: Column) -> Column:
    """Hashes of an item's window, each name or opening word once as a slot and once as it stands."""
    slots = [F.xxhash64(F.lit(_SLOT + kind)) for kind in "mnu"]

    def add(done: Column, word: Column) -> Column:
        ways = F.array_distinct(F.when(word.startswith(_SLOT + "m"), F.array(_kind(word), _value(word))).otherwise(F.array(_kind(word))))
        return F.flatten(F.transform(ways, lambda way: F.transform(done, lambda d: F.array_append(d, F.xxhash64(way)))))

    templates = F.aggregate(window, F.array(F.array().cast("array<bigint>")), add)
    # With few words besides slots, too much ordinary text would agree.
    telling = F.filter(templates, lambda t: F.size(F.filter(t, lambda h: ~h.isin(*slots))) * 3 >= F.size(t))
    plain = F.transform(window, lambda w: F.xxhash64(_value(w)))
    return F.array_distinct(F.transform(F.array_append(telling, plain), lambda t: F.xxhash64(t)))


def _compared(pairs: Column, length: Column) -> Column:
    """Windows that a document holds at one place, and whether any of their slots differ.

    ``pairs`` has for each word of the item its value ``a``, the document's
    ``b``, whether they may stand for each other (``fits``) and whether the
    item's word is a name.
    """

    def both(p: Column) -> Column:
        return F.struct(p["a"].alias("a"), p["b"].alias("b"))

    named = F.transform(F.filter(pairs, lambda p: p["name"] & p["fits"]), both)

    def outvoted(named: Column) -> Column:
        counted = F.transform(
            F.array_distinct(named),
            lambda p, i: F.struct(p["a"].alias("a"), p["b"].alias("b"), F.struct(F.size(F.filter(named, lambda q: q == p)), -i).alias("votes")),
        )

        def loses(p: Column, all_pairs: Column) -> Column:
            return (p["a"] != p["b"]) & F.exists(
                all_pairs, lambda q: ((q["a"] == p["a"]) != (q["b"] == p["b"])) & (q["votes"] > p["votes"])
            )

        return _once(counted, lambda c: F.transform(F.filter(c, lambda p: loses(p, c)), both))

    # 2 for the same word, 1 for another that fits, 0 for one that does not.
    marks = _once(
        _once(named, outvoted),
        lambda out: F.transform(
            pairs,
            lambda p: F.when(p["a"] == p["b"], 2).when(p["fits"] & ~F.array_contains(out, both(p)), 1).otherwise(0),
        ),
    )

    def held(marks: Column) -> Column:
        def window(at: Column) -> Column:
            return F.slice(marks, at + 1, length)

        return F.filter(
            _starts(marks, length),
            lambda at: (F.array_min(window(at)) > 0) & (F.size(F.filter(window(at), lambda m: m == 2)) * 2 >= length),
        )

    return _once(
        marks,
        lambda m: _once(
            held(m),
            lambda places: F.struct(
                places.alias("places"), F.exists(places, lambda at: F.array_min(F.slice(m, at + 1, length)) == 1).alias("reworded")
            ),
        ),
    )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    work: Workspace,
    *,
    window: int = WINDOW,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``share``, ``reworded_slots``.

    ``share`` is the part of the item's windows found; ``reworded_slots``
    tells whether any name, number or unit differs from the item's.
    """
    inner = F.filter(template_words(F.col("text"), _INNER), lambda w: w.startswith(_SLOT + "m"))
    items = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
        # Texts that share an id are searched for one by one.
        .withColumn("question", F.monotonically_increasing_id())
        .select(
            "item_id",
            "question",
            template_words(F.col("text")).alias("item_words"),
            template_words(F.col("text"), f"{_NAMES}|{_OPENERS}").alias("open_words"),
            F.array_distinct(F.transform(inner, _value)).alias("names"),
        )
        .where(F.size("item_words") >= MIN_WORDS)
        .withColumn("length", F.least(F.size("item_words"), F.lit(window)))
    )
    items = work.store(items, "items")
    # At most ``window`` different lengths; more than one only if some items are very short.
    lengths = sorted(r.length for r in items.select("length").distinct().collect())

    item_windows = (
        items.select("question", "open_words", "length", F.explode(_starts(F.col("open_words"), F.col("length"))).alias("item_at"))
        .select("question", "length", "item_at", F.explode(_readings(F.slice("open_words", F.col("item_at") + 1, F.col("length")))).alias("hash"))
    )
    item_windows = work.store(item_windows, "item_windows")

    def hashes(words: Column) -> Column:
        """(length, place, hash) of all windows that the items' lengths ask for, in both readings."""

        def of_length(kinds: Column, n: int) -> Column:
            return F.transform(
                _starts(kinds, F.lit(n)),
                lambda i: F.struct(F.lit(n).alias("n"), i.alias("at"), F.xxhash64(F.slice(kinds, i + 1, n)).alias("hash")),
            )

        none = F.array().cast("array<struct<n:int,at:int,hash:bigint>>")
        readings = F.array(F.transform(words, lambda w: F.xxhash64(_kind(w))), F.transform(words, lambda w: F.xxhash64(_value(w))))
        return F.flatten(F.transform(readings, lambda kinds: F.flatten(F.array(none, *[of_length(kinds, n) for n in lengths]))))

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    hits = (
        texts.select("doc_id", template_words(F.col("text")).alias("words"))
        # The outer form keeps Spark from working the windows out again to test for empty arrays.
        .select("doc_id", F.inline_outer(_once(F.col("words"), hashes)))
        .join(item_windows, "hash")
        .where("n = length")
        .select("doc_id", "question", (F.col("at") - F.col("item_at")).alias("shift"))
    )
    aligned = work.store(hits.distinct(), "alignments")

    # Only documents that may hold an item are read again, to compare their words.
    suspects = work.store(aligned.select("doc_id").distinct(), "suspects")
    words = texts.join(suspects, "doc_id", "left_semi").select("doc_id", template_words(F.col("text")).alias("words"))
    words = work.store(words, "words")

    def pair(a: Column, b: Column) -> Column:
        known = F.array_contains("names", _value(a))
        slots = a.startswith(_SLOT) & (_kind(a) == _kind(b))
        # Lower-case text does not show its names, but the item does.
        name = known & ~F.left(b, F.lit(2)).isin(_SLOT + "n", _SLOT + "u")
        return F.struct(
            _value(a).alias("a"), F.coalesce(_value(b), F.lit("")).alias("b"), F.coalesce(slots | name, F.lit(False)).alias("fits"),
            (known | a.startswith(_SLOT + "m")).alias("name"),
        )

    pairs = F.transform("item_words", lambda a, k: _once(F.get("words", k + F.col("shift")), lambda b: pair(a, b)))
    # Windows of mostly slots say little about a question whose slots were changed.
    telling = F.filter(
        _starts(F.col("item_words"), F.col("length")),
        lambda at: F.size(
            F.filter(
                F.slice("item_words", at + 1, F.col("length")),
                lambda w: F.left(w, F.lit(2)).isin(_SLOT + "n", _SLOT + "u") | F.array_contains("names", _value(w)),
            )
        ) * 2 <= F.col("length"),
    )
    shares = items.select("item_id", "question", (F.size("item_words") - F.col("length") + 1).alias("windows"), telling.alias("telling"))
    found = F.size("places") / F.col("windows")
    found_telling = F.size(F.array_intersect("places", "telling")) / F.nullif(F.size("telling"), F.lit(0))
    return (
        aligned.join(items.drop("open_words", "item_id"), "question")
        .join(words, "doc_id")
        .select("doc_id", "question", _once(pairs, lambda p: _compared(p, F.col("length"))).alias("held"))
        .where("size(held.places) > 0")
        .groupBy("doc_id", "question")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("held.places"))).alias("places"),
            F.max("held.reworded").alias("reworded_slots"),
        )
        .join(shares, "question")
        .select("doc_id", "item_id", F.greatest(found, found_telling).alias("share"), "reworded_slots")
        .where(F.col("share") >= min_share)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("share").alias("share"),
            F.max_by("reworded_slots", F.struct("share", ~F.col("reworded_slots"))).alias("reworded_slots"),
        )
    )
