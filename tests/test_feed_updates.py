"""Article lookups and batch upserts of the news feed, on small made-up feeds."""

import datetime as dt

import pytest

from tonelex.sources import news as nw
from tonelex.sources.tables import NEWS_SCHEMA


def _feed(spark):
    # Made-up feed rows: a revision, an exact re-delivery, a bad publication
    # time that a later revision fixes, and one that stays bad.
    t = lambda h: dt.datetime(2019, 3, 1, h)
    rows = [
        ("A1", "Financial", "wire", "t1", "s1", "b1", "2019-02-28 10:00:00", t(1), ",gid7,", None),
        ("A1", "Financial", "wire", "UPDATE 1-t1", "s1", "b1 more", "2019-02-28 10:00:00", t(5), ",gid7,", None),
        ("A2", "Financial", "wire", "t2", None, "b2", "2019-03-01 08:00:00", t(2), ",MARS0, gid7", None),
        ("A2", "Financial", "wire", "t2", None, "b2", "2019-03-01 08:00:00", t(2), ",MARS0, gid7", None),
        ("A3", "Financial", "wire", "t3", None, "b3", "N/A", t(3), ",gid7,", None),
        ("A3", "Financial", "wire", "t3", None, "b3", "2019-03-01 09:00:00", t(6), ",gid7,", None),
        ("A4", "Financial", "wire", "t4", None, "b4", "2019-02-30 09:00:00", t(4), ",gid7,", None),
    ]
    return spark.createDataFrame(rows, NEWS_SCHEMA)


def _clean(df):
    return sorted(tuple(r) for r in df.select(*nw.CLEAN_COLUMNS).collect())


def test_fetch_latest_row_of_given_ids(spark):
    news = _feed(spark)
    ids = spark.createDataFrame([("A1",), ("A1",), ("A4",), ("ZZ",)], "article_id string")
    got = {r.article_id: r.title for r in nw.fetch_articles(news, ids).collect()}
    assert got == {"A1": "UPDATE 1-t1", "A4": "t4"}


def test_read_news_export_as_json(spark, tmp_path):
    _feed(spark).write.json(str(tmp_path / "export"))
    back = nw.read_news(spark, str(tmp_path / "export"), "json")
    assert _clean(nw.current_articles(back)) == _clean(nw.current_articles(_feed(spark)))


def test_read_price_files_per_ticker(spark, tmp_path):
    from tonelex.sources.prices import read_prices_csv

    # Made-up price files in the usual download layout, one per ticker.
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices" / "AAA.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,1.0,2.0,0.5,1.5,1.4,100\n"
        "2024-01-03,1.5,2.5,1.0,2.0,1.9,200\n")
    (tmp_path / "prices" / "BB.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,9.0,10.0,8.0,9.6,9.5,50\n")
    got = {(r.ticker, r.price_date.day): (r.open, r.adj_close, r.volume)
           for r in read_prices_csv(spark, str(tmp_path / "prices")).collect()}
    assert got == {("AAA", 2): (1.0, 1.4, 100), ("AAA", 3): (1.5, 1.9, 200), ("BB", 2): (9.0, 9.5, 50)}
    (tmp_path / "prices" / "CC.csv").write_text("Date,Volume,Open\n2024-01-02,5,1.0\n")
    with pytest.raises(Exception):
        read_prices_csv(spark, str(tmp_path / "prices")).collect()
