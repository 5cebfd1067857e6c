from lakecart.llm import licenses

SCHEMA = "doc_id long, text string, licences string, low string"

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""
NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# The notices as their licences give them.
NOTICES = {
    "BSD-2-Clause": BSD.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in"),
    "BSD-3-Clause": BSD + NAMES.replace("Neither", "3. Neither"),
    "MIT": """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
""",
    "GPL-3.0-or-later": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
""",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "All-Rights-Reserved": "Copyright (c) 2020 A. Holder. All rights reserved.",
}


def scan(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    return {r.doc_id: r.licences for r in licenses.license_notices(docs).collect()}


def test_notices_in_lines_and_wrapped_paragraphs(spark):
    got = scan(spark, [
        (1, "no full stop here\nReleased under the MIT License."),
        (2, BSD), (3, BSD + NAMES),
        (4, "Some text. LICENSED UNDER CC BY-NC 4.0. More text. All rights reserved."),
        (5, "We talked about the license of the dog and its copyright."),
        (6, None), (7, ""), (8, BSD[:200]), (None, "All rights reserved."),
    ])
    assert got == {
        1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: ["CC-BY-NC-4.0", "All-Rights-Reserved"],
        8: [], None: ["All-Rights-Reserved"],
    }


def test_every_licence_is_found_by_its_own_notice(spark):
    assert set(NOTICES) == {licence for licence, _ in licenses.RULES}
    got = scan(spark, list(enumerate(NOTICES.values())) + [(99, "See section v. All rights reserved.")])
    assert {name: got.get(i) for i, name in enumerate(NOTICES)} == {name: [name] for name in NOTICES}
    assert got[99] == ["All-Rights-Reserved"]


def test_every_known_sentence_passes_the_cue_filter():
    for forms in licenses.SENTENCES.values():
        assert all(any(c in s for c in licenses.CUES) for s in forms)


def test_rules_use_known_identifiers():
    assert {n for _, names in licenses.RULES for n in names} == set(licenses.SENTENCES)


def test_empty_table(spark):
    assert scan(spark, []) == {}
