"""Edge cases of the column expressions."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from gradeframe import functions as G
from gradeframe.operators.reports import score_ratio
from gradeframe.policy import DEFAULT_POLICY


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_percent(spark):
    got = one_column(spark, ["87.5%", "-5%", "", None, "N/A", "--", "85%%", "100%", ".5%"], G.parse_percent)
    assert got == [0.875, -0.05, None, None, None, None, None, 1.0, 0.005]


def test_parse_percent_digits(spark):
    got = one_column(spark, ["87.5%", "-5%", "", "N/A"], G.parse_percent_digits)
    assert got == [8.75, 0.05, None, None]


def test_score_ratio_and_clip(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 20.0), (25.0, 20.0), (-1.0, 20.0),
                                (15.0, 20.0)], "t double, m double")
    got = [r[0] for r in df.select(score_ratio("t", "m")).collect()]
    assert got == [1.0, 0.0, None, None, 1.0, 0.0, 0.75]


def test_format_id(spark):
    assert one_column(spark, [1001234567, None], G.format_id, "long") == ["1001234567", None]


def test_extract_practical(spark):
    got = one_column(spark, ["CRS-F-LEC0101-20229", "CRS-F-LEC0101-20229 and CRS-F-PRA0102-20229", None],
                     G.extract_practical)
    assert got == [None, "PRA0102", None]


def test_clock_hour(spark):
    got = one_column(spark, ["12:00 AM", "12:10 PM", "01:00 pm", "9:00 AM", "13:00 PM", "noon", None],
                     G.clock_hour)
    assert got == [0, 12, 13, 9, None, None, None]


def test_is_present(spark):
    yes = one_column(spark, ["Y", "yes", "1", "TRUE", "true", "Yes"], G.is_present)
    no = one_column(spark, ["n", "0", "2", "x", " y", "", None, "absent"], G.is_present)
    assert all(yes) and not any(no)


def test_export_name_parts(spark):
    got = one_column(spark, ["2.10.1.retake.xlsx", "2.10.xlsx", "notes.xlsx", "2.10.4.xlsx", "1.9.3.xlsx"],
                     G.export_name_parts)
    assert [(r["day"], r["hour"], r["version"], r["name_ok"]) for r in got] == [
        (2, 10, "1", True), (None, None, None, False), (None, None, None, False), (None, None, None, False),
        (1, 9, "3", True)]


def test_slot_window(spark):
    df = spark.createDataFrame([(2, 10), (1, 9)], "d int, h int")
    got = df.select(G.slot_start("d", "h", DEFAULT_POLICY).alias("s")).select(
        "s", G.slot_end("s", DEFAULT_POLICY).alias("e")).collect()
    assert got[0]["s"] == dt.datetime(2022, 10, 11, 10) and got[0]["e"] == dt.datetime(2022, 10, 11, 11)
    assert got[1]["s"] == dt.datetime(2022, 10, 17, 9)


def test_parse_submitted(spark):
    got = one_column(spark, ["2022-10-11 10:10:00 EDT", "2022-10-14", "2022-02-30 10:00:00 EDT", None],
                     G.parse_submitted)
    assert got == [dt.datetime(2022, 10, 11, 10, 10), None, None, None]


@pytest.mark.parametrize("num,version,ok", [(1000000010, "1", True), (1000000015, "1", False),
                                            (1000000015, "2", True), (1000000019, "3", True),
                                            (None, "1", False), (1000000013, "4", False)])
def test_version_matches(spark, num, version, ok):
    df = spark.createDataFrame([(num, version)], "n long, v string")
    assert df.select(G.version_matches("n", "v", DEFAULT_POLICY)).first()[0] is ok


def test_canonical_topic(spark):
    got = one_column(spark, ["Indexing in LOOPS", "Matrices", "Writing functions A", None],
                     lambda c: G.canonical_topic(c, DEFAULT_POLICY))
    assert got == ["Loops", None, "Functions", None]


def test_strip_parentheses(spark):
    got = one_column(spark, ["(100048)", "100048", "(", "()", None], G.strip_parentheses)
    assert got == ["100048", "100048", "(", "", None]


def test_time_of_day(spark):
    got = one_column(spark, ["10:30:00", "24:00:00", "9:30:00", "10:61:00", None], G.time_of_day_ok)
    assert got == [True, False, False, False, False]


def test_text_rules_reject_what_only_looks_right(spark):
    df = spark.createDataFrame([("85%\n", "1d", "10:30:00\n", "9" * 40 + "%")], "pct string, mark string, t string, long string")
    row = df.select(G.parse_percent("pct"), G.is_present("mark"), G.is_present(F.lit("1f")), G.is_present(F.lit("0x1p0")),
                    G.is_present(F.lit("1.0")), G.time_of_day_ok("t"), G.parse_percent_digits("long")).first()
    assert list(row) == [None, False, False, False, True, False, pytest.approx(1e38)]


def test_slots_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Toronto")
    time.tzset()
    try:
        start = spark.range(1).select(G.slot_start(F.lit(2), F.lit(10), DEFAULT_POLICY).cast("string"),
                                      G.slot_start(F.lit(999999999), F.lit(10), DEFAULT_POLICY)).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert start[0].endswith("10:00:00") and start[1] is None
