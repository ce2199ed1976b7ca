"""Window totals carried from day to day equal a plain count of each day's window."""

import datetime as dt
import random

import pytest

from tonelex.operators.scoring import preaggregated_window_stats

FIRST, LAST, LOOK_BACK = dt.date(2024, 1, 10), dt.date(2024, 2, 20), 7
SCHEMA = "term string, news_date date, return_date date, cnt long, wsum double, nz long, since date, till date"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def by_hand(rows, include_cutoff, limited, least=1):
    out = {}
    for n in range((LAST - FIRST).days + 1):
        today = FIRST + dt.timedelta(days=n)
        for term, news, known, cnt, wsum, nz, since, till in rows:
            inside = today - dt.timedelta(days=LOOK_BACK) <= news < today
            if not inside or limited and (since and today < since or till and today > till):
                continue
            df, total, moved = out.get((term, today), (0, 0.0, 0))
            if known and (known < today or include_cutoff and known == today):
                total, moved = total + wsum, moved + nz
            out[term, today] = (df + cnt, total, moved)
    return {k: v for k, v in out.items() if v[0] >= least}


@pytest.mark.parametrize("include_cutoff,limited,least", [(True, False, 1), (False, False, 4), (True, True, 1)])
def test_totals_equal_each_days_window(spark, include_cutoff, limited, least):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        n = rng.randrange(60)
        known = rng.choice([None, day(n + rng.randrange(1, 12))])
        rows.append((rng.choice("abcde"), day(n), known, rng.randrange(1, 4), rng.uniform(-9, 9) if known else None, rng.randrange(4) if known else 0,
                     rng.choice([None, day(n + rng.randrange(4))]), rng.choice([None, day(n + rng.randrange(2, 9))])))
    pre = spark.createDataFrame(rows, SCHEMA)
    got = preaggregated_window_stats(pre, FIRST, LAST, LOOK_BACK, include_cutoff, valid=("since", "till") if limited else (), min_df=least)
    got = {(r.term, r.lexicon_date): (r.df, r.wsum, r.nz) for r in got.collect()}
    expected = by_hand(rows, include_cutoff, limited, least)
    assert got.keys() == expected.keys() and len(got) > 50
    for k, (df, wsum, nz) in expected.items():
        assert got[k] == (df, pytest.approx(wsum, abs=1e-9), nz)


def test_rows_are_not_copied_before_the_last_sum(spark):
    rows = spark.createDataFrame([("a", day(9), day(10), 1, 1.0, 1, None, None)], SCHEMA)
    plan = preaggregated_window_stats(rows, FIRST, LAST, LOOK_BACK)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode") < plan.index("Window")                 # plans read from the result down to the input
