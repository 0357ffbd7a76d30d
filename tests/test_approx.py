import os

import numpy as np
import pytest

from encore.plans import approx
from encore.sources import tables


def _log(spark, data_dir):
    return tables.listen_log(spark, data_dir).toPandas()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_listeners_within_5_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = approx.approx_daily_listeners(spark, d).toPandas().set_index("day")["n_users_est"]
    log = _log(spark, d)
    log = log[log["ts"].notna() & (log["userId"] != "")]
    exact = log.groupby((log["ts"] // 86_400_000).astype("int64"))["userId"].nunique()
    exact.index = [np.datetime64("1970-01-01") + np.timedelta64(int(i), "D") for i in exact.index]
    got.index = [np.datetime64(x) for x in got.index]
    assert set(got.index) == set(exact.index)
    assert ((got[exact.index] - exact).abs() <= 0.05 * exact).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_artist_listeners_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = approx.approx_artist_listeners(spark, d).toPandas().set_index("artist")["n_listeners_est"]
    log = _log(spark, d)
    plays = log[(log["page"] == "NextSong") & log["artist"].notna() & (log["userId"] != "")]
    exact = plays.groupby("artist")["userId"].nunique()
    assert set(got.index) == set(exact.index)
    err = (got[exact.index] - exact).abs()
    assert (err <= np.maximum(0.05 * exact, 2)).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = approx.approx_play_length_quantiles(spark, d).toPandas()
    log = _log(spark, d)
    plays = log[(log["page"] == "NextSong") & log["length"].notna()]
    for _, row in got.iterrows():
        values = np.sort(plays[plays["level"] == row["level"]]["length"].to_numpy())
        n = len(values)
        assert row["n"] == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            ranks = np.nonzero(values == row[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_songs_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = approx.approx_top_songs(spark, d).toPandas()
    log = _log(spark, d)
    plays = log[(log["page"] == "NextSong") & log["song"].notna() & log["artist"].notna()]
    n = len(plays)
    exact = plays.groupby(["song", "artist"]).size()
    c100 = exact.nlargest(100).iloc[-1] if len(exact) >= 100 else 0
    est = got.set_index(["song", "artist"])["n_plays_est"]
    assert len(got) <= 100
    assert ((exact[est.index] - est).abs() <= 0.001 * n).all()
    must = set(exact[exact > c100 + 0.002 * n].index)
    never = set(exact[exact < c100 - 0.002 * n].index)
    assert must <= set(est.index) and not (never & set(est.index))


def test_heavy_hitters_small_k_bound(spark):
    from encore.operators.sketches import heavy_hitters
    rng = np.random.default_rng(3)
    keys = rng.zipf(1.5, 20_000) % 500
    df = spark.createDataFrame([(int(x),) for x in keys], "k long").repartition(7)
    got = heavy_hitters(df, ["k"], 50).toPandas().set_index("k")["n_est"]
    exact = np.bincount(keys)
    bound = len(keys) / 51
    for k, est in got.items():
        assert exact[k] - bound <= est <= exact[k]
    assert set(np.nonzero(exact > bound)[0]) <= set(got.index)
