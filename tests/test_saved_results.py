"""Run reports, re-selected lexicons and the tone of articles."""

import os

import pytest

from tonelex.jobs import lexicons
from tonelex.sources import reports as rp


def test_run_report_keeps_runs_apart(spark, tmp_path):
    summary = spark.createDataFrame([(1, "train", 5, "2024-01-01", "2024-01-09", 1, 3, 1)],
                                    "walk int, role string, samples long, first_date string, last_date string, down long, flat long, up long")
    metrics = spark.createDataFrame([(1, 0, "recall", 0.5), (None, None, "accuracy", 0.25)], "walk int, label int, metric string, value double")
    coverage = spark.createDataFrame([("all", None, 2.0, 1.0, 2.0, 0)], "scope string, walk int, volatile double, calm double, ratio double, excluded_walks long")
    for run, size in (("first", "50"), ("second", "20"), ("first", "40")):
        rp.write_run_report(spark, run, {"split_size": size}, summary, metrics, coverage if run == "first" else None, str(tmp_path))
    rows = {(r.run_id, r.section, r.name): r.value for r in rp.read_run_report(spark, str(tmp_path)).collect()}
    assert (rows["first", "parameters", "split_size"], rows["second", "parameters", "split_size"]) == ("40", "20")
    assert rows["first", "sizes", "1:train:flat"] == "3" and rows["first", "metrics", "1:0:recall"] == "0.5"
    assert rows["second", "metrics", "all:all:accuracy"] == "0.25" and rows["first", "coverage", "all:all:ratio"] == "2.0"
    assert not any(run == "second" and section == "coverage" for run, section, _ in rows)


def test_saved_scores_take_other_bands(spark):
    scores = [("2024-01-01", f"t{i}", float(i - 5)) for i in range(11)]
    saved = spark.createDataFrame(scores, "lexicon_date string, term string, score double")
    found = {(r.term, r.polarity) for r in lexicons.select_saved(saved, (80, 100), (0, 20)).collect()}
    assert found == {("t8", "positive"), ("t9", "positive"), ("t10", "positive"), ("t0", "negative"), ("t1", "negative"), ("t2", "negative")}
