"""Column functions that turn article text into tokens, words and n-grams.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; only stemming (``porter.stem_tokens``) needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A letter a-z that starts a dotted abbreviation (u.s., u.k.): not preceded by
# a letter or digit, and followed by a dot and another letter and dot.
ABBREVIATION_DOT = r"(?<![\p{L}\p{N}])([a-z])\.(?=[a-z]\.)"
# A run of ASCII punctuation (Java's \p{Punct}, which includes the underscore).
PUNCTUATION_RUN = r"\p{Punct}+"
# A dotted abbreviation as a whole, used by the legacy normalisation.
ABBREVIATION = r"(?:[a-z]\.)+"
# White space of any script.
WHITE_SPACE = r"(?U)\s+"
# A word: a run of two or more Unicode letters, digits or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"


def assemble_text(title: Column, snippet: Column, body: Column) -> Column:
    """Title, snippet and body joined by spaces, null parts skipped, lower-cased."""
    return F.lower(F.concat_ws(" ", title, snippet, body))


def collapse_spaces(text: Column) -> Column:
    """White space runs turned into one space, ends trimmed."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def normalize_text(text: Column, legacy: bool = False) -> Column:
    """Abbreviation dots removed (``u.s.`` to ``us``) and punctuation runs made spaces.

    ``legacy`` reproduces the older single-pass cleaning: only the first
    dotted abbreviation found is collapsed (everywhere it occurs), and text
    with no dotted abbreviation at all is left untouched.
    """
    if not legacy:
        dotless = F.regexp_replace(text, ABBREVIATION_DOT, "$1")
        return collapse_spaces(F.regexp_replace(dotless, PUNCTUATION_RUN, " "))
    first = F.regexp_extract(text, ABBREVIATION, 0)
    collapsed = F.replace(text, first, F.replace(first, F.lit("."), F.lit("")))
    stripped = collapse_spaces(F.regexp_replace(collapsed, PUNCTUATION_RUN, " "))
    return F.when(first != "", stripped).otherwise(text)


def split_tokens(text: Column) -> Column:
    """Tokens of a text split on white space, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda t: t != "")


def words(text: Column) -> Column:
    """Words of a text in order: maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def ngrams(word_list: Column, n: int) -> Column:
    """All runs of ``n`` consecutive words, joined by one space."""
    size = F.size(word_list)
    grams = F.transform(F.sequence(F.lit(0), size - n),
                        lambda i: F.array_join(F.slice(word_list, i + 1, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_range(word_list: Column, low: int, high: int) -> Column:
    """N-grams for every ``n`` from ``low`` to ``high``."""
    if low < 1 or high < low:
        raise ValueError(f"bad n-gram range ({low}, {high})")
    parts = [ngrams(word_list, n) for n in range(low, high + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
