"""Recognising licence notices by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences; the identifiers found, in text order, are then matched against
ordered rules, each a sequence of identifiers that stands for a licence.  A
rule uses up the sentences it matches, so a longer licence listed first is not
reported again as the shorter one inside it.

Sentences are cut in two ways, because notices come both as lines of their own
and as paragraphs wrapped over several lines: once at every line end, once
only at blank lines; a licence counts when either reading shows it.

Everything is a column expression over one row: there is no shuffle, and
documents without a licence word are dropped before the costly steps.

Defined results: NULL and empty texts hold no licence; repeated rows are
reported once each; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences, normalised: lower-case words and digits with single spaces.
SENTENCES = {
    "mit-short": ("released under the mit license", "licensed under the mit license", "mit license", "the mit license"),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "apache-short": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "apache-grant": ("licensed under the apache license version 2 0 the license",),
    "apache-terms": ("you may not use this file except in compliance with the license",),
    "gpl3-short": (
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
    ),
    "gpl-grant": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation either version 3 of the license or at your "
        "option any later version",
        # The usual notice has a colon before this part, which cuts it off.
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation either version 3 of the license or at your option any later version",
    ),
    "mpl2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    "cc-by": ("licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"),
    "cc-by-sa": (
        "licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    ),
    "cc-by-nc": (
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ),
    "reserved": ("all rights reserved",),
}

# Licences and the identifier sequences that stand for them, longest notice first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-short", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-short",)),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-short",)),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl2",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("All-Rights-Reserved", ("reserved",)),
)

# Every known sentence holds one of these, so a text without any needs no further look.
CUES = ("licen", "permi", "redistribut", "copyright", "rights reserved")

# The full stop of "v. 2.0" ends no sentence.
_AT_STOPS = r"(?<=[.!?;:])(?<!\bv\.)\s+|(?<=\bv\.)\s++(?!\d)"
_AT_LINES = r"\s*\n\s*|" + _AT_STOPS
_AT_BLANK_LINES = r"\s*\n\s*\n\s*|" + _AT_STOPS


def _identifiers(text: Column, cut: str) -> Column:
    """Identifiers of the known sentences in a lower-case text, in order."""
    known = {sentence: name for name, forms in SENTENCES.items() for sentence in forms}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    said = F.transform(F.split(text, cut), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.filter(said, lambda s: s.isin(*known)), lambda s: F.element_at(names, s))


def _licences(identifiers: Column) -> Column:
    """Licences that an identifier sequence holds, in rule order."""

    def use(state: Column, rule: Column) -> Column:
        held = state["left"].contains(rule["marks"])
        return F.struct(
            F.when(held, F.replace(state["left"], rule["marks"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(held, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"),
        )

    rules = F.array(*[
        F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{n}>" for n in names)).alias("marks"))
        for licence, names in RULES
    ])
    marks = F.array_join(F.transform(identifiers, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "")
    start = F.struct(marks.alias("left"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, use, lambda s: s["found"])


def license_notices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with a licence notice: ``id_col``, ``licences``, ``sentences`` (identifiers in text order).

    Documents that hold known sentences but complete no rule are returned
    with an empty ``licences``.
    """
    low = docs.select(F.col(id_col), F.lower(F.col(text_col)).alias("low"))
    cued = low.where(reduce(Column.__or__, [F.col("low").contains(c) for c in CUES]))
    read = cued.select(
        id_col,
        _identifiers(F.col("low"), _AT_LINES).alias("lines"),
        _identifiers(F.col("low"), _AT_BLANK_LINES).alias("paragraphs"),
    ).where("size(lines) + size(paragraphs) > 0")
    return read.select(
        id_col,
        F.array_union(_licences(F.col("paragraphs")), _licences(F.col("lines"))).alias("licences"),
        F.when(F.size("lines") >= F.size("paragraphs"), F.col("lines")).otherwise(F.col("paragraphs")).alias("sentences"),
    )
