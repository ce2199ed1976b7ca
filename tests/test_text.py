import pytest
from pyspark.sql import functions as F

from tonelex.functions import text as tx

NORMALIZE_CASES = [
    ("the u.s. bank rose.", "the us bank rose", "the us bank rose"),
    ("profit rose. the u.s. bank fell.", "profit rose the us bank fell", "profit rose the u s bank fell"),
    ("the u.s. and u.k. agree", "the us and uk agree", "the us and u k agree"),
    ("profit rose.banks fell", "profit rose banks fell", "profit rosebanks fell"),
    ("up 3%, again!", "up 3 again", "up 3%, again!"),
]


@pytest.mark.parametrize("text,default,legacy", NORMALIZE_CASES)
def test_normalize(spark, text, default, legacy):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(tx.normalize_text(F.col("t")).alias("d"), tx.normalize_text(F.col("t"), legacy=True).alias("l")).first()
    collapse = lambda s: " ".join(s.split())
    assert collapse(row.d) == default
    assert collapse(row.l) == legacy


def test_words_keep_unicode_letters(spark):
    df = spark.createDataFrame([("café über a b2 x_y 3.14 niño",)], "t string")
    assert df.select(tx.words(F.col("t")).alias("w")).first().w == ["café", "über", "b2", "x_y", "14", "niño"]


def test_ngrams_short_texts(spark):
    df = spark.createDataFrame([(["a1", "b2", "c3"],), (["a1"],), ([],)], "w array<string>")
    rows = df.select(tx.ngram_range(F.col("w"), 1, 3).alias("g")).collect()
    assert rows[0].g == ["a1", "b2", "c3", "a1 b2", "b2 c3", "a1 b2 c3"]
    assert rows[1].g == ["a1"]
    assert rows[2].g == []


def test_assemble_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame([("T", None, "Body"), (None, None, None), ("A", "", "B")], "t string, s string, b string")
    out = [r.x for r in df.select(tx.assemble_text(F.col("t"), F.col("s"), F.col("b")).alias("x")).collect()]
    assert out == ["t body", "", "a  b"]


def test_stop_words_keep_order_and_repeats(spark):
    from tonelex.operators.mentions import remove_stopwords

    df = spark.createDataFrame([("x", ["the", "bank", "the", "rose", "bank"])], "article_id string, tokens array<string>")
    assert remove_stopwords(df, ["the"]).first().tokens == ["bank", "rose", "bank"]
