"""Walk-forward options and saved results on small rows made up for the tests."""

import datetime as dt

import pytest

from lexicon_example import tables
from tonelex.operators import walks as wk
from tonelex.operators.features import build_samples, embed_articles
from tonelex.plans.walk_forward import WalkForwardPlan, WalkParams
from tonelex.sources import reports
from tonelex.sources.companies import company_universe, read_company_map_tsv
from tonelex.sources.news import current_articles


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def walk_plan(spark, **changes) -> WalkForwardPlan:
    """Three folds of one news date (3, 4 and 5 January): one walk that trains on two of them."""
    companies, prices, news = tables(spark)
    params = WalkParams(**{"split_size": 1, "n_training": 2, "look_back": 1, "last_date": "2024-01-05", "min_df": 1,
                           "max_df": 1.0, "ngram_range": (1, 1), "lexicon_mode": "only_delta", "lexicon_percentile": 0, **changes})
    vectors = spark.createDataFrame([], "model string, term string, vector array<double>")
    return WalkForwardPlan(spark, current_articles(news), prices, company_universe(companies, "Financial"), vectors, [], params)


def test_date_range_limits_the_news(spark):
    assert [tuple(r)[1:] for r in walk_plan(spark).walks.collect()] == [(day(3), day(4), day(5), day(5))]
    dates = walk_plan(spark, first_date="2024-01-03", last_date="2024-01-08").calendar
    assert [r.news_date for r in dates.orderBy("news_date").collect()] == [day(4), day(5), day(8)]


def test_walk_lexicon_discounts_old_news(spark):
    def scores(**changes):
        return {r.term: r.score for r in walk_plan(spark, **changes).walk_lexicons().collect()}

    # News of 2 January before moves of 2% (AAA) and -4% (BBB) on the 3rd; later moves are flat or not yet known.
    assert scores() == pytest.approx({"profit": 0, "growth": 2, "merger": -1})
    # Three days before the test period: an eighth of each return with a half-life of one day.
    assert scores(lexicon_half_life=1) == pytest.approx({"profit": 0, "growth": 0.25, "merger": -0.125})
    # Moves that end a day later than they start are known a day later.
    assert set(scores(lexicon_horizon=2)) == set()
    with pytest.raises(ValueError):
        walk_plan(spark, lexicon_half_life=0)


def test_rolled_training_set_keeps_rows_from_its_own_start(spark):
    tagged = spark.createDataFrame([(1, "train", "A", day(1)), (1, "train", "A", day(2)), (1, "test", "A", day(3)),
                                    (2, "train", "A", day(2)), (2, "test", "A", day(4))],
                                   "walk int, role string, ticker string, sample_date date")
    walks = spark.createDataFrame([(1, day(1)), (2, day(2))], "walk int, train_start date")
    got = sorted((r.walk, r.sample_date.day) for r in wk.roll_training_set(tagged, walks).collect())
    assert got == [(1, 1), (1, 2), (2, 2), (2, 3)]


def test_article_vectors_are_means_over_token_occurrences(spark):
    tokens = spark.createDataFrame([("a1", ["up", "up", "down", "new"]), ("a2", ["new"])], "article_id string, tokens array<string>")
    vectors = spark.createDataFrame([("sentiment", "up", [3.0, 0.0]), ("sentiment", "down", [0.0, 3.0]),
                                     ("classic", "new", [9.0, 9.0])], "model string, term string, vector array<double>")
    rows = embed_articles(tokens, vectors).collect()
    assert [(r.article_id, r.matched, r.vector) for r in rows] == [("a1", 3, pytest.approx([2.0, 1.0]))]


def test_samples_order_clusters_by_size_and_pad(spark):
    clusters = spark.createDataFrame([("A", "n1", 0, [1.0, 0.0]), ("A", "n2", 1, [0.0, 1.0]), ("A", "n3", 1, [0.0, 1.0])],
                                     "ticker string, article_id string, cluster int, centroid array<double>")
    labels = spark.createDataFrame([("A", 1.5, 1), ("B", 0.0, 0)], "ticker string, ret double, label int")
    row, = build_samples(clusters, labels, ["ticker"], k=3, dim=2).collect()
    assert row.features == [0, 1, 1, 0, 0, 0] and row.members == {0: ["n2", "n3"], 1: ["n1"]} and row.label == 1


def test_saved_predictions_replace_their_walk(spark, tmp_path):
    schema = "walk int, ticker string, sample_date date, ret double, label int, predicted_label int, outputs array<double>"
    first = [(1, "A", day(2), 0.25, 0, 1, [0.25, 0.5, 0.25]), (2, "A", day(3), -1.5, -1, -1, [0.0, 0.0, 1.0])]
    reports.write_predictions(spark.createDataFrame(first, schema), str(tmp_path))
    assert sorted(map(tuple, reports.read_predictions(spark, str(tmp_path)).collect())) == first
    again = [(2, "B", day(4), 2.0, 1, 0, [1.0, 0.0, 0.0])]
    reports.write_predictions(spark.createDataFrame(again, schema), str(tmp_path))
    assert sorted(map(tuple, reports.read_predictions(spark, str(tmp_path)).collect())) == [first[0], again[0]]


def test_company_map_files(spark, tmp_path):
    (tmp_path / "Health Care.tsv").write_text("name\tticker\tcodes\nAcme\tAAA\tACME,ACMEX\n")
    row, = read_company_map_tsv(spark, str(tmp_path)).collect()
    assert (row.ticker, row.codes, row.industry) == ("AAA", "ACME,ACMEX", "Health Care")
