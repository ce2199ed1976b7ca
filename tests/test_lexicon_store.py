from datetime import date

from tonelex.jobs import lexicons
from tonelex.jobs.common import Context
from tonelex.params import LexiconParams


def test_industries_and_bands_have_their_own_folders(spark):
    one, other = Context(spark, "unused", "Health Care"), Context(spark, "unused", "Financial")
    narrow = LexiconParams(positive_band=(95, 100), negative_band=None)
    folders = {lexicons.industry_folder(ctx, params, "out") for ctx in (one, other) for params in (LexiconParams(), narrow)}
    assert len(folders) == 4


def test_a_smaller_run_returns_no_days_of_an_earlier_one(spark, data_root):
    assert lexicons.daily_lexicons(spark, f"{data_root}/sf0.01").count() > 0
    assert lexicons.daily_lexicons(spark, f"{data_root}/sf0.001").count() == 0
