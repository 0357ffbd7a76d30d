import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.text import parse_int, truncate_utf8
from encore.functions.timeparts import calendar_parts, epoch_ms_to_second


@pytest.mark.parametrize("text,want", [
    ("a" * 300, "a" * 256), ("é" * 200, "é" * 128), ("a" + "é" * 200, "a" + "é" * 127),
    ("a" * 253 + "\U0001F600" + "b", "a" * 253), ("short", "short"), ("", ""), (None, None),
])
def test_truncate_utf8(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(truncate_utf8("s").alias("t")).first()["t"]
    assert got == want
    if got is not None:
        assert len(got.encode("utf-8")) <= 256


@pytest.mark.parametrize("text,want", [("3", 3), (" 12 ", 12), ("", None), ("x", None),
                                       ("3000000000", None), ("+5", 5), ("1.5", None), (None, None)])
def test_parse_int(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_int("s").alias("v")).first()["v"]
    assert got == want


def test_epoch_seconds_and_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(4102444800999,), (-1500,), (1541191397796,)], "ts long")
    rows = df.select(epoch_ms_to_second("ts").alias("t")).select("t", *calendar_parts("t")).collect()
    assert rows[0]["t"] == datetime.datetime(2100, 1, 1, 0, 0, 0)
    assert rows[1]["t"] == datetime.datetime(1969, 12, 31, 23, 59, 59)
    assert (rows[2]["t"], rows[2]["week"], rows[2]["weekday"]) == (
        datetime.datetime(2018, 11, 2, 20, 43, 17), 44, 5)
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_dense_ids_any_partitioning(spark):
    from encore.operators.keys import with_dense_ids
    df = spark.createDataFrame([(i % 7, i % 3) for i in range(500)], "a int, b int").repartition(13)
    got = with_dense_ids(df, "id", ["a", "b"]).toPandas().sort_values("id")
    assert list(got["id"]) == list(range(500))
    assert list(zip(got["a"], got["b"])) == sorted(zip(got["a"], got["b"]))


def test_exact_percentiles_with_spikes(spark):
    import math

    import numpy as np

    from encore.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(5)
    rows = [("a", 0.0)] * 300 + [("a", float(x)) for x in rng.exponential(50, 700).round(3)] + \
           [("b", float(x)) for x in rng.integers(0, 5, 37)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", [0.5, 0.9, 0.99], 1.0).collect()}
    for g in ["a", "b"]:
        values = np.sort([v for k, v in rows if k == g])
        for q in [0.5, 0.9, 0.99]:
            want = values[math.ceil(q * len(values)) - 1]
            assert got[g][f"v_p{round(q * 100)}"] == want
