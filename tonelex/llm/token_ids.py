"""Token ids of whole texts from a tokenizer file, and what they cost at each context limit."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from unicodedata import is_normalized

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = "word_bpe_49k.json"
USUAL_LIMITS = tuple(2 ** n for n in range(9, 18))               # 512 to 131,072
# Byte-level vocabularies write a byte as its Latin-1 character, or, where that is not printable, as the next
# character from 256 on.
SYMBOLS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def in_pieces(texts: Iterable[str | None], most: int = 1_000_000) -> Iterable[list[str | None]]:
    """The same texts in lists of at most ``most`` characters, or one longer text."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text or "") > most:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text or "")
    yield piece


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    The tokenizer drops white space, ignores case and never joins characters across
    white space, nor a letter and a punctuation mark.  A text's ids are therefore those of its
    words in a row, and a word's final mark can be looked up on its own.  Ids are
    little-endian unsigned 32-bit numbers.  The memory is emptied when it holds
    ``most`` words.
    """

    def __init__(self, path: str, most: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"           # Spark runs a task per core already
        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        self.model = self.tokenizer.model

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null is a text without tokens."""
        split = []
        for text in texts:
            data = (text or "").encode()
            # Names of special tokens keep their case, as only that spelling is one.
            split.append((data if b"<|" in data else data.lower()).split())
        words = set().union(*split)
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = words
        self._learn(new)
        return [b"".join([self.known[w] for w in words]) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        marked = {w for w in new if w[-1:] in (b".", b",") and w[:-1].decode().isalpha()}
        plain = (new - marked | {w[:-1] for w in marked} | {w[-1:] for w in marked}) - self.known.keys()
        other = []
        for word in plain:
            text = word.decode()
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                # Only the model's own step changes such a word.
                symbols = word.decode("latin-1").translate(SYMBOLS)
                self.known[word] = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
            else:
                other.append(word)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        for word, result in zip(other, encoded, strict=True):
            self.known[word] = array("I", result.ids).tobytes()
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process and file, kept between tasks."""
    return WordEncoder(path)


def length_histogram(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """How many texts have each encoded length: ``tokens``, ``documents``.  Null text has length 0."""
    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        encoder = word_encoder(path)
        return pd.Series([len(ids) // 4 for piece in in_pieces(texts) for ids in encoder.encode(piece)], dtype="int64")
    return docs.groupBy(lengths(text).alias("tokens")).agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """What each length in a histogram, and each of ``limits``, means as a context limit.

    Per row, with ``tokens`` as the limit: ``documents`` of exactly that length,
    ``longer`` ones that it would cut, ``total_tokens`` of all texts,
    ``truncated_tokens`` left after cutting each text at the limit, and ``share``,
    the part of texts no longer than it, so that a quantile is the first row to
    reach it.  All follow from sums over the histogram, which has at most one row per
    token of the longest text.  Other limits join them as lengths that no text has;
    without any text their ``share`` is null.
    """
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(n), 0) for n in limits], "tokens long, documents long")
    histogram = histogram.select("tokens", "documents").unionByName(asked).groupBy("tokens").agg(F.sum("documents").alias("documents"))
    upto = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("tokens").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.col("tokens") * F.col("documents")
    longer = F.coalesce(F.sum("documents").over(after), F.lit(0))
    return histogram.select(
        "tokens", "documents", longer.alias("longer"), F.sum(own).over(everything).alias("total_tokens"),
        (F.sum(own).over(upto) + longer * F.col("tokens")).alias("truncated_tokens"),
        F.try_divide(F.sum("documents").over(upto), F.sum("documents").over(everything)).alias("share"))


def token_length_report(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents at every length that occurs and at the usual context limits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text")
    return context_limits(length_histogram(docs, tokenizer_path()), USUAL_LIMITS)
