"""Every job with reference SQL returns exactly what the SQL returns, run by
DuckDB over the same Parquet tables."""

import math

import duckdb
import pandas as pd
import pytest

from gradeframe import jobs
from gradeframe.operators.sqlref import reference_names, reference_sql
from gradeframe.sources.tables import SCHEMAS

HELPERS = {"parsed_quiz_rows", "flagged_attempts", "quiz_destinations"}
NAMES = [n for n in reference_names() if n not in HELPERS]
DATASETS = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return "<null>"
    if isinstance(value, float):
        return repr(int(value)) if value.is_integer() else repr(round(value, 9))
    if hasattr(value, "item") and not hasattr(value, "tolist"):
        value = value.item()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return repr([_norm(v) for v in value])
    return repr(value)


def _rows(frame):
    return sorted(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None))


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for ds in DATASETS:
        con = duckdb.connect()
        for t in SCHEMAS:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root / ds / t}.parquet'")
        cons[ds] = con
    return cons


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, duck, dataset, name):
    got = getattr(jobs, name)(spark, str(data_root / dataset)).toPandas()
    want = duck[dataset].execute(reference_sql(name)).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
