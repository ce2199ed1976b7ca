"""Porter's suffix-stripping stemmer, from M. F. Porter, "An algorithm for
suffix stripping", Program 14(3), 1980.

A word is split into consonant (C) and vowel (V) runs, ``[C](VC)^m[V]``;
``m`` is its measure.  Five steps remove or replace suffixes under
conditions on the measure of what remains.  Within steps 2 to 4 only the
rule with the longest matching suffix is tried.  As in the author's own
release, words of one or two characters are left as they are.

Characters other than the five vowels count as consonants (``y`` is a
vowel after a consonant), so tokens with digits, underscores or non-ASCII
letters go through the same rules.

``stem_tokens`` applies the stemmer to array columns in Arrow batches.  The
stems are memoised per Python worker: token frequencies follow Zipf's law,
so nearly all lookups hit the cache and no shuffle of tokens is needed.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = frozenset("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """Number of VC sequences in ``stem``."""
    m, previous_vowel = 0, False
    for i in range(len(stem)):
        vowel = not _is_consonant(stem, i)
        if previous_vowel and not vowel:
            m += 1
        previous_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _ends_double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1)


def _ends_cvc(word: str) -> bool:
    """``*o``: ends consonant-vowel-consonant, the last not w, x or y."""
    if len(word) < 3:
        return False
    return (_is_consonant(word, len(word) - 3) and not _is_consonant(word, len(word) - 2)
            and _is_consonant(word, len(word) - 1) and word[-1] not in "wxy")


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


# Suffix rules of steps 2 and 3 as (suffix, replacement), applied when the
# remaining stem has measure above zero.  They are the paper's tables.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Suffixes that step 4 removes when the remaining stem has measure above one.
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(w: str, suffixes):
    best = None
    for item in suffixes:
        suffix = item[0] if isinstance(item, tuple) else item
        if w.endswith(suffix) and (best is None or len(suffix) > len(best[0] if isinstance(best, tuple) else best)):
            best = item
    return best


def _replace_rules(w: str, rules) -> str:
    rule = _longest(w, rules)
    if rule is None:
        return w
    suffix, replacement = rule
    stem = w[: -len(suffix)]
    return stem + replacement if _measure(stem) > 0 else w


def _step4(w: str) -> str:
    suffix = _longest(w, _STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def porter_stem(word: str) -> str:
    """Stem of one lower-case word."""
    if len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rules(w, _STEP2)
    w = _replace_rules(w, _STEP3)
    w = _step4(w)
    return _step5(w)


cached_stem = lru_cache(maxsize=500_000)(porter_stem)


def _stem_series(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda arr: None if arr is None else [cached_stem(t) for t in arr])


_stem_udf = F.pandas_udf(_stem_series, T.ArrayType(T.StringType()))


def stem_tokens(tokens: Column) -> Column:
    """Each token of an ``array<string>`` column replaced by its stem."""
    return _stem_udf(tokens)
