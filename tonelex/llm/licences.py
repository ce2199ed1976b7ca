"""Licences that texts state: notice phrases and identifier tags, found in one pass by Aho-Corasick automata.

An identifier tag is followed by an expression such as ``(MIT OR GPL-2.0-only) AND
Apache-2.0 WITH LLVM-exception``.  A shunting-yard parser turns it into operations in the
order they bind and evaluates them to what the reader is bound to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelex.llm.byte_words import plain_words

# Phrases that name a licence on their own, with the label each gives.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases of licence notices.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "zlib license": "zlib",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released into the public domain": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx-license-identifier:", "license-expression:", "sectionlicense:")
# How far each licence family binds those who reuse the text, from 0 (not at all) to 1 (no reuse).
BINDING = {"public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1, "0bsd": 0.1, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "bsl": 0.2,
           "apache": 0.3, "cc-by": 0.3, "epl": 0.5, "mpl": 0.5, "lgpl": 0.6, "gpl": 0.8, "agpl": 0.9, "all-rights-reserved": 1.0}
UNKNOWN = 0.7
EXCEPTION = 0.2                                                  # an exception takes this much off
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")


def family(identifier: str) -> str:
    """The label of a licence identifier: the longest known family it starts with, or else the identifier itself."""
    fits = [name for name in BINDING if re.match(rf"{re.escape(name)}(?![a-z0-9])", identifier)]
    return max(fits, key=len, default=identifier)


def in_postfix(expression: str) -> list[str]:
    """The longest valid expression at the start of a text (in lower case), operators after their operands.

    Operators bind in the order with, and, or; brackets come first.  Empty if the text does not start with
    an expression.  An unclosed bracket closes at the end.
    """
    output: list[str] = []
    waiting: list[str] = []
    complete: list[str] = []
    operand_next, end = True, 0
    for token in TOKEN.finditer(expression):
        word = token.group()
        if expression[end:token.start()].strip(" \t") or operand_next == (word in PRECEDENCE or word == ")"):
            break
        end = token.end()
        if word == "(":
            waiting.append(word)
        elif word == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            output.append(word.rstrip(".:"))
            operand_next = False
        if not operand_next:
            complete = output + [w for w in reversed(waiting) if w != "("]
    return complete


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels of all licences in an expression, and how far it binds.

    Of licences joined by "or" the reader may choose the least binding one, "and" makes the most
    binding one count, and "with" names an exception that loosens the licence before it.
    """
    labels: set[str] = set()
    values: list[tuple[str, float]] = []
    for token in in_postfix(expression):
        if token not in PRECEDENCE:
            name = family(token)
            values.append((name, BINDING.get(name, UNKNOWN)))
            continue
        (left, a), (right, b) = values[-2:]
        del values[-2:]
        if token == "with":
            labels.add(left)
            values.append(("", max(a - EXCEPTION, 0.0)))
        else:
            labels |= {left, right}
            values.append(("", min(a, b) if token == "or" else max(a, b)))
    labels |= {name for name, _ in values}
    return labels - {""}, values[0][1] if values else 0.0


@lru_cache(maxsize=1)
def automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """One automaton for phrases over words joined by spaces, one for tags over the text as it is."""
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in {**NAMES, **NOTICES}.items():
        phrases.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in NAMES))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def tagged_expressions(text: str) -> Iterator[str]:
    """The rest of the line after each identifier tag of a lower-case text."""
    for end, _ in automata()[1].iter(text):
        line = text.find("\n", end)
        yield text[end + 1:line if line >= 0 else len(text)]


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of licence names, first and last of them (as word numbers), their labels, all labels, how far they bind."""
    words = plain_words((text or "").encode())
    joined = f" {b' '.join(words).decode()} "
    labels, named, places = set(), set(), []
    binding, word, at = 0.0, 0, 0
    for end, (length, label, is_name) in automata()[0].iter(joined):
        labels.add(label)
        binding = max(binding, BINDING[label])
        if is_name:
            start = end - length
            word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            named.add(label)
            places.append(word)
    for expression in tagged_expressions((text or "").lower()):
        found, value = evaluate(expression)
        labels |= found
        binding = max(binding, value)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(named)), ",".join(sorted(labels)), binding)


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What licences each document states.

    ``n_base`` counts the places where one of ``NAMES`` stands, as consecutive words; ``first_word`` and
    ``last_word`` are the first and last of those places, counted in words from 0, null without any.
    ``base_labels`` lists the labels of those names, ``labels`` also those of ``NOTICES`` and of
    tagged expressions, each once, in order, joined by commas.  ``score`` tells how far the strictest
    statement binds who reuses the text: 0 if none was found, 1 if reuse is reserved.

    Null and empty texts state nothing.  Every row gives one row, repeated ones too; other columns are left out.
    """
    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(t) for t in texts], columns=[part.split()[0] for part in RESULT.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})
    return docs.select(key, scanned(F.col(text).cast("string")).alias("found")).select(key, "found.*")


def licence_report(spark, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
