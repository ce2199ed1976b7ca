import random
import re

import pytest

from tonelex.llm.licences import NAMES, evaluate, in_postfix, scan, scan_licences


@pytest.mark.parametrize("expression, postfix", [
    ("mit", "mit"),
    ("mit or apache-2.0 and bsd-3-clause", "mit apache-2.0 bsd-3-clause and or"),
    ("(mit or apache-2.0) and isc */", "mit apache-2.0 or isc and"),
    ("gpl-2.0-only with classpath-exception-2.0 or mit", "gpl-2.0-only classpath-exception-2.0 with mit or"),
    ("mit or", "mit"), ("or mit", ""), ("", ""), ("(mit or isc", "mit isc or"), ("mit) and isc", "mit"), ("mit isc", "mit"), ("()", ""),
])
def test_operators_bind_in_order(expression, postfix):
    assert " ".join(in_postfix(expression)) == postfix


def test_expressions_are_evaluated():
    assert evaluate("mit or gpl-3.0-or-later") == ({"mit", "gpl"}, 0.2)
    assert evaluate("mit and gpl-3.0-or-later") == ({"mit", "gpl"}, 0.8)
    labels, binding = evaluate("gpl-2.0-only with classpath-exception-2.0")
    assert labels == {"gpl"} and binding == pytest.approx(0.6)
    assert evaluate("licenseref-own") == ({"licenseref-own"}, 0.7)


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in NAMES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_names_stand_where_a_plain_loop_finds_them():
    rng = random.Random(4)
    words = "gnu general public license apache cc by mit License, CC-BY GNU\nGeneral ünlicense by. mitä".split(" ")
    for _ in range(300):
        text = " ".join(rng.choices(words, k=rng.randrange(80)))
        assert scan(text)[:5] == by_hand(text)
    assert scan("MIT license apache license")[:5] == (4, 2, 0, 2, "apache,mit")


def test_table(spark):
    texts = ["// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ncode", "Under the Apache License; all rights reserved.", None, "", "none here",
             "word " * 100_000 + "mit license"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, labels string")
    found = {tuple(r) for r in scan_licences(rows).collect()}
    assert scan_licences(rows).count() == 2 * len(texts)
    assert found == {(0, 10, 0, None, None, "", "gpl,mit", 0.2), (1, 7, 1, 2, 2, "apache", "all-rights-reserved,apache", 1.0),
                     (2, 0, 0, None, None, "", "", 0.0), (3, 0, 0, None, None, "", "", 0.0), (4, 2, 0, None, None, "", "", 0.0),
                     (5, 100_002, 1, 100_000, 100_000, "mit", "mit", 0.2)}
    assert scan_licences(rows.where("false")).count() == 0
