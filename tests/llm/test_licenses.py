"""Licence scan: phrase places against plain Python, and which of overlapping notices stay."""

from __future__ import annotations

import re

from runnel.llm.license_rules import signature_rules
from runnel.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

TEXTS = [
    "Released under the MIT License.", "cc by cc by CC-BY", "", None, "...", "apache licensed", "Öl GNU general PUBLIC\nlicense, v2!",
    "This work is licensed under the GNU General Public License, version 3. See the MIT license too.",
    "Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: Apache-2.0", "word " * 30000 + "mit license", "gnu general public",
    "mit license " * 300,
]


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    first = [i for i, _ in starts]
    return (len(words), len(starts), min(first, default=None), max(first, default=None), ",".join(sorted({x for _, x in starts})))


def test_phrases_equal_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (1, TEXTS[1], "clash")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, words string")).collect()
    want = sorted(((r[0] is None, r[0] or 0), plain(r[1])) for r in rows)
    assert sorted(((r.doc_id is None, r.doc_id or 0), (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got) == want
    labels = {r.doc_id: (r.labels, r.score) for r in got if r.doc_id is not None}
    assert labels[0] == ("mit", 0.9)
    assert labels[7] == ("gpl,gpl-3.0,mit", 0.9)
    assert labels[8] == ("cc-by,cc-by-nc", 0.9)
    assert labels[9] == ("apache-2.0", 1.0)
    assert labels[2] == labels[3] == labels[11] == ("", 0.0)


def test_identifiers_and_names_without_the_usual_keyword(spark):
    notices = {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
               "Released under the Expat License": "mit", "SPDX-License-Identifier: GPL-3.0": "gpl-3.0"}
    got = scan_licenses(spark.createDataFrame([(n, n) for n in notices], "doc_id string, text string"))
    assert {r.doc_id: r.labels for r in got.collect()} == notices


def test_rules(spark):
    rules = signature_rules()
    assert len(rules) > 200
    assert all(re.compile(r.pattern) for r in rules)
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
