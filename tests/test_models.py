import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from encore.plans import models
from encore.sources import tables


def _auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_churn_scores_rank_held_out_users(spark, data_root):
    d = f"{data_root}/sf0.1"
    scores = models.churn_prediction(spark, d).toPandas()
    data = models.churn_dataset(tables.listen_log(spark, d), models._epoch_ms(models.CHURN_CUTOFF))
    labels = data.select("user_id", "label").toPandas()
    joined = scores.merge(labels, on="user_id")
    assert len(joined) == len(scores) == len(labels)
    assert scores["churn_score"].between(0, 1).all()
    odd = joined[joined["user_id"] % 2 == 1]
    assert _auc(odd["churn_score"].to_numpy(), odd["label"].to_numpy()) >= 0.65


def test_recommendations_are_unplayed_and_ten(spark, sf001):
    recs = models.song_recommendations(spark, sf001).toPandas()
    log = tables.listen_log(spark, sf001).toPandas()
    plays = log[(log["page"] == "NextSong") & log["song"].notna() & log["artist"].notna()].copy()
    plays["user_id"] = pd.to_numeric(plays["userId"].str.strip(), errors="coerce")
    plays = plays[plays["user_id"].notna()]
    played = set(zip(plays["user_id"].astype(int), plays["song"], plays["artist"]))
    assert not any((u, s, a) in played for u, s, a in zip(recs.user_id, recs.song, recs.artist))
    per_user = recs.groupby("user_id").size()
    assert set(per_user.index) == set(plays["user_id"].astype(int))
    assert (per_user == 10).all()
    assert (recs.groupby("user_id")["rank"].apply(lambda r: sorted(r) == list(range(1, 11)))).all()


def test_best_unplayed_items_are_found_block_by_block(spark, monkeypatch):
    # Factors made up for this test; user 0 has played all but 12 items.
    monkeypatch.setattr(models, "ITEMS_IN_BLOCK", 50)
    rng = np.random.default_rng(5)
    u, v = rng.normal(size=(20, 4)).astype("float32"), (rng.normal(size=(400, 4)) * rng.pareto(1, (400, 1))).astype("float32")
    played = {(0, i) for i in range(388)} | {(int(a), int(b)) for a, b in zip(rng.integers(1, 20, 900), rng.integers(0, 400, 900))}
    users, items = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(m)], "id int, features array<float>") for m in (u, v))
    counts = spark.createDataFrame(sorted(played), "user_id int, item int")
    found = models.best_unplayed(users, items, counts, 10).toPandas().sort_values(["user_id", "rank"])
    scores = u.astype(float) @ v.astype(float).T
    for user in range(20):
        want = [i for i in np.argsort(-scores[user]) if (user, int(i)) not in played][:10]
        assert found[found["user_id"] == user]["item"].tolist() == want


def test_segments_cover_every_user_once(spark, sf001):
    seg = models.listener_segments(spark, sf001).toPandas()
    users = (tables.listen_log(spark, sf001).where("ts IS NOT NULL")
             .select(F.trim("userId").alias("u")).where("u <> ''").distinct().count())
    assert seg["user_id"].is_unique and len(seg) == users
    assert seg["segment"].between(0, 4).all() and seg["segment"].nunique() > 1
