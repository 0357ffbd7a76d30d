"""Ordered look-backs stay exact when one user holds a third of all rows."""

import numpy as np
import pandas as pd
import pytest

from encore.plans import users
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up activity: user "17" has a third of the rows, spread over many
    # sessions and days, with level changes, repeats and equal times.
    rng = np.random.default_rng(11)
    rows = []
    for user in ["17"] * 40 + [str(u) for u in range(100, 180)]:
        session = int(rng.integers(1, 10_000))
        ts = 1_538_352_000_000 + int(rng.integers(0, 80 * 86_400_000))
        level = "free"
        for item in range(int(rng.integers(5, 40))):
            ts += int(rng.choice([0, 1000, 60_000, 1_900_000, 90_000_000], p=[.05, .4, .4, .1, .05]))
            if rng.random() < 0.05:
                level = "paid" if level == "free" else "free"
            page = str(rng.choice(["NextSong", "NextSong", "Home", "Thumbs Up"]))
            song = f"s{int(rng.integers(0, 30))}" if page == "NextSong" else None
            artist = f"a{int(rng.integers(0, 5))}" if page == "NextSong" else None
            rows.append((f"log-{item % 3}", user, session, item, ts, level, page, song, artist))
            if rng.random() < 0.03:
                rows.append(rows[-1])
    df = pd.DataFrame(rows, columns=["log_key", "userId", "sessionId", "itemInSession", "ts", "level",
                                     "page", "song", "artist"])
    assert (df["userId"] == "17").mean() > 0.25
    return df, spark.createDataFrame(df).repartition(16)


def test_level_history(skewed):
    pdf, sdf = skewed
    got = users.level_history(sdf).toPandas()
    r = pdf.assign(user_id=pdf["userId"].astype(int)).sort_values(["user_id", "ts", "level"]).copy()
    prev = r.groupby("user_id")["level"].shift()
    r["run"] = (prev.isna() | (prev != r["level"])).astype(int).groupby(r["user_id"]).cumsum()
    runs = r.groupby(["user_id", "run"]).agg(level=("level", "first"), valid_from=("ts", "min"),
                                             n_events=("ts", "size")).reset_index()
    runs["valid_to"] = runs.groupby("user_id")["valid_from"].shift(-1)
    for c in ["valid_from", "valid_to"]:
        runs[c] = pd.to_datetime(runs[c], unit="ms")
    assert_same_rows(got, runs[["user_id", "level", "valid_from", "valid_to", "n_events"]])
