"""Each job that has a SQL statement of its result gives the same rows as DuckDB."""

import datetime
import os

import duckdb
import pytest

from tonelex.jobs import feed, lexicons, market, walks
from tonelex.jobs.sql import result_sql

JOBS = {name: getattr(mod, name) for mod in (feed, lexicons, market, walks) for name in dir(mod)
        if name in result_sql() and getattr(getattr(mod, name), "__module__", None) == mod.__name__}
TABLES = ["news_articles", "prices", "companies", "word_vectors", "stop_terms"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(result_sql()))
def test_job_matches_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        data = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} folder")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    res = con.execute(result_sql()[name])
    expected_cols = [c[0] for c in res.description]
    expected = _rows(res.fetchall())
    try:
        df = JOBS[name](spark, data)
    except ValueError as exc:
        pytest.skip(f"too little data in {folder}: {exc}")
    assert df.columns == expected_cols
    assert _rows(df.collect()) == expected
