import pytest

from lexicon_example import plan

# Expected scores of the hand-made market for the day 2024-01-08, per mode.
EXPECTED = {
    "only_delta": {"fraud": -5, "growth": 6, "loss": -5, "merger": 2.666667, "profit": 0},
    "only_abs_delta": {"fraud": 5, "growth": 6, "loss": 5, "merger": 5.333333, "profit": 2.666667},
    "only_tfidf": {"flat": 0.851417, "fraud": 0.769449, "growth": 0.781589, "halt": 0.769449, "loss": 0.638709,
                   "merger": 0.549288, "profit": 0.713392},
    "tfidf_x_delta": {"fraud": -3.847244, "growth": 4.603771, "loss": -3.193543, "merger": 1.833128,
                      "profit": -0.180420},
    "tfidf_x_abs_delta": {"fraud": 3.847244, "growth": 4.603771, "loss": 3.193543, "merger": 3.163945,
                          "profit": 2.130432},
}
BOUNDS = {
    "only_delta": (-5, 4.666667), "only_abs_delta": (3.6, 5.733333), "only_tfidf": (0.602940, 0.809520),
    "tfidf_x_delta": (-3.585763, 3.495513), "tfidf_x_abs_delta": (2.543837, 4.301160),
}


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_scores_per_mode(spark, mode):
    p = plan(spark, mode=mode)
    scores = {r.term: r.score for r in p.scores(mode).collect()}
    assert scores == pytest.approx(EXPECTED[mode], abs=1e-6)
    b = p.percentiles(p.scores(mode)).first()
    assert (b.neg_high, b.pos_low) == pytest.approx(BOUNDS[mode], abs=1e-6)


@pytest.mark.parametrize("mode", ["only_delta", "only_abs_delta"])
def test_preaggregated_plan_equals_mention_plan(spark, mode):
    p = plan(spark, mode=mode)
    fast = {r.term: r.score for r in p.scores(mode, preaggregated=True).collect()}
    slow = {r.term: r.score for r in p.scores(mode, preaggregated=False).collect()}
    assert fast == pytest.approx(slow, abs=1e-9)


def test_document_frequency_and_window_size(spark):
    p = plan(spark)
    df = {r.term: r.df for r in p.document_frequency.collect()}
    assert df == {"flat": 1, "fraud": 1, "growth": 2, "halt": 1, "loss": 2, "merger": 3, "profit": 4}
    assert p.sizes.first().mentions == 7


def test_lexicon(spark):
    rows = {(r.term, r.polarity) for r in plan(spark).lexicon().collect()}
    assert rows == {("growth", "positive"), ("fraud", "negative"), ("loss", "negative")}


def test_no_lookahead(spark):
    scores = {r.term: r.score for r in plan(spark, include_cutoff_day=False).score_table.collect()}
    assert scores["growth"] == pytest.approx(2)
    assert scores["merger"] == pytest.approx(-1)


def test_sparse_window_is_skipped(spark):
    assert plan(spark, min_df=10).lexicon().count() == 0


def test_excluded_vocabulary(spark):
    rows = {r.term: r.score for r in plan(spark, min_df=2).excluded_vocabulary_scores().collect()}
    assert rows == {"fraud": pytest.approx(-5)}


def test_ranking_ties_by_term(spark):
    ranks = [(r.rank, r.term) for r in plan(spark).ranking().orderBy("rank").collect()]
    assert ranks == [(1, "growth"), (2, "merger"), (3, "profit"), (4, "fraud"), (5, "loss")]


def test_bands_turned_off(spark):
    rows = {r.polarity for r in plan(spark, negative_band=None).lexicon().collect()}
    assert rows == {"positive"}


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        plan(spark, mode="delta_squared")


def test_discount_with_long_half_life_equals_scores(spark):
    p = plan(spark)
    plain = {r.term: r.score for r in p.score_table.collect()}
    slow = {r.term: r.score for r in p.discounted_scores(1e12).collect()}
    assert slow == pytest.approx(plain, abs=1e-6)


def test_no_cartesian_product_or_row_udf(spark):
    p = plan(spark, stemming=True, ngram_range=(1, 3))
    text = p.lexicon()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("mode", ["only_delta", "only_abs_delta"])
def test_industry_plan_equals_single_industry_plan(spark, mode):
    from lexicon_example import LEXICON_DAY, tables
    from tonelex.operators.market import price_returns
    from tonelex.plans.lexicons import industry_lexicons
    from tonelex.sources.companies import company_map
    from tonelex.sources.news import article_index, current_articles

    p = plan(spark, mode=mode, positive_band=(50, 100), negative_band=(0, 50))
    companies, prices, news = tables(spark)
    together = industry_lexicons(spark, current_articles(news), article_index(news), price_returns(prices),
                                 company_map(companies)[0], None, p.params, LEXICON_DAY, LEXICON_DAY)
    got = sorted((r.industry, r.lexicon_date, r.term, r.polarity, r.score) for r in together.collect())
    alone = sorted(("Financial", r.lexicon_date, r.term, r.polarity, r.score) for r in p.lexicon().collect())
    assert got == alone and got


def test_all_mode_scores_equal_each_mode(spark):
    from tonelex.operators import scoring as sc

    p = plan(spark, mode="only_tfidf")
    rows = sc.tfidf_weights(p.windowed_terms, p.document_frequency, ["lexicon_date"])
    together = {r.term: r for r in sc.all_mode_scores(rows, ["lexicon_date"]).collect()}
    for mode, expected in EXPECTED.items():
        got = {t: getattr(r, mode) for t, r in together.items() if getattr(r, mode) is not None}
        assert got == pytest.approx(expected, abs=1e-6)


def test_scores_and_lexicon_stem_the_text_once(spark):
    built = plan(spark, stemming=True, min_df=2)
    for table in (built.score_table, built.lexicon()):
        assert table._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
