"""Validating parsers: good lines become typed rows, bad lines get a reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.text import space_tokens, utf8_text
from eventide.operators import ingest

UTC = dt.timezone.utc


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id bigint, line string")


def _by_id(df):
    return {r["line_id"]: r for r in df.collect()}


def test_behavior_lines_trim_and_case(spark):
    rows = [
        "1,10,7,pv,1704067200",
        "2, 10 ,7, pv ,1704067499",
        "3,20,7,pv,1704067500",
        "4,20,7,buy,1704067501",
        "5,30,8,PV,1704067502",
        "6,5,8,pv,1704067503,extra",
        "\t7 ,8,\t9 ,cart,\t1704067504 ",
    ]
    parsed = ingest.parse_behavior(_lines(spark, rows))
    good = _by_id(ingest.good(parsed, ingest.BEHAVIOR_COLUMNS))
    assert len(good) == 7
    assert good[2]["item_id"] == 10 and good[2]["behavior"] == "pv"
    assert good[5]["behavior"] == "PV"
    assert good[6]["item_id"] == 5
    assert good[7]["user_id"] == 7 and good[7]["category_id"] == 9
    assert good[1]["ts"].astimezone(UTC) == dt.datetime(2024, 1, 1, tzinfo=UTC)
    assert ingest.rejects(parsed).count() == 0


def test_behavior_bad_lines_are_quarantined_with_a_reason(spark):
    # Deliberately broken lines, made up for the test.
    rows = [
        "1,10,7,pv",  # short
        "1,x,7,pv,1704067200",  # not a number
        "",  # empty
        "user_id,item_id,category_id,behavior,timestamp",  # header
        "1,10,99999999999,pv,1704067200",  # category over 32 bits
        "1,10,7,pv,12.5",
        "1,10,7,pv,1e3",
        "1,10,7,pv,-",
        "1,10,7,pv,NaN",
        "1,10,7,pv,",
        "9,9,9,fav,1704067200",  # the only good line
    ]
    parsed = ingest.parse_behavior(_lines(spark, rows))
    bad = _by_id(ingest.rejects(parsed))
    assert set(bad) == set(range(1, 11))
    assert bad[1]["reason"].startswith("fewer than 5")
    assert bad[2]["reason"].startswith("item_id")
    assert bad[5]["reason"].startswith("category_id")
    assert bad[3]["line"] == ""
    assert ingest.good(parsed, ingest.BEHAVIOR_COLUMNS).count() == 1


def test_fail_switch_stops_on_a_bad_line(spark):
    import pytest

    # "oops" is a broken line made up for the test.
    parsed = ingest.parse_behavior(_lines(spark, ["1,10,7,pv,1704067200", "oops"]))
    with pytest.raises(Exception, match="bad line 2"):
        ingest.fail_on_bad(parsed).collect()


def test_access_log_times_are_strict_and_zone_is_ignored(spark):
    # Log lines made up for the test, several with broken times on purpose.
    rows = [
        "10.0.0.1 - - 01/01/2024:00:00:03 +0000 GET /a",
        "10.0.0.2 - bob 01/01/2024:00:00:04 +0800 POST /a",
        "10.0.0.1 - - 17/May/2015:10:05:03 +0000 GET /x",
        "10.0.0.1 - - 32/05/2015:10:05:03 +0000 GET /x",
        "10.0.0.1 - - 1/05/2015:10:05:03 +0000 GET /x",
        "10.0.0.1 - - 01/05/2015:24:00:00 +0000 GET /x",
        "10.0.0.1 - - 01/05/2015:10:05:60 +0000 GET /x",
        "10.0.0.1 -  - 01/01/2024:00:00:03 +0000 GET /a",  # doubled space shifts fields
        "short line",
        "10.0.0.1 - - 29/02/2024:23:59:59 -0500 get /b?x=1 extra",
    ]
    parsed = ingest.parse_access_log(_lines(spark, rows))
    good = _by_id(ingest.good(parsed, ingest.ACCESS_COLUMNS))
    assert set(good) == {1, 2, 10}
    assert good[2]["user_name"] == "bob"
    assert good[2]["ts"].astimezone(UTC) == dt.datetime(2024, 1, 1, 0, 0, 4, tzinfo=UTC)
    assert good[10]["method"] == "get" and good[10]["url"] == "/b?x=1"
    assert good[10]["ts"].astimezone(UTC) == dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    assert set(_by_id(ingest.rejects(parsed))) == {3, 4, 5, 6, 7, 8, 9}


def test_sensor_lines_need_a_finite_temperature(spark):
    # Readings made up for the test, several broken on purpose.
    rows = [
        "s1,1704067200,35.5",
        "s1, 1704067204 , 31.0",
        "s2,1704067214,-2.5",
        "s3,1704067214,NaN",
        "s3,1704067214,Infinity",
        "s3,1704067214,n/a",
        "s3,1704067214,",
        "s3,1704067214",
        " ,1704067214,1.0",
        "s4,1704067214,12,5",  # a decimal comma: the fourth field is ignored
        "s5,1704067214,-273.2",
        "s6,1704067214,1e999",
        "s7,1704067214,1d",
    ]
    parsed = ingest.parse_sensor(_lines(spark, rows))
    good = _by_id(ingest.good(parsed, ingest.SENSOR_COLUMNS))
    assert set(good) == {1, 2, 3, 10, 11}
    assert good[10]["temperature"] == 12.0
    assert good[11]["temperature"] == -273.2
    assert len(_by_id(ingest.rejects(parsed))) == 8


def test_space_tokens_follow_split_on_single_spaces(spark):
    df = spark.createDataFrame([("a b a",), (" a  b  ",), ("",), ("   ",), ("x\ty ",), (None,)], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "b", "a"], ["", "a", "", "b"], [""], [], ["x\ty"], []]


def test_utf8_decoding_replaces_ill_formed_bytes(spark):
    # Byte strings made up for the test; the middle ones are corrupted on purpose.
    samples = [b"hello world", "héllo".encode(), b"ab\xff\xfec", b"\xe2\x82x", b"\xf0\x9f\x98", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    want = [None if s is None else s.decode("utf-8", "replace") for s in samples]
    assert got == want
