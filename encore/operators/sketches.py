"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summary (``percentile_approx``); both keep
small, mergeable per-group state.  Heavy hitters use Misra-Gries summaries:
each partition keeps at most ``k`` counters, summaries are merged by adding
counters and cutting back to ``k``, and every estimate undercounts the true
count by at most N/(k+1) (Agarwal et al., "Mergeable Summaries", 2012).
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce_to_k(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter from all
    counters and keep the positive ones (at most k)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, keys: list, k: int) -> DataFrame:
    """(keys..., n_est) for the surviving counters of a Misra-Gries summary
    with ``k`` counters over the rows of ``df``.  n_est <= true count <=
    n_est + N/(k+1)."""
    key_schema = T.StructType([df.schema[c] for c in keys])
    out_schema = T.StructType(list(key_schema.fields) + [T.StructField("n_est", T.LongType())])

    def summarize(batches):
        total = None
        for pdf in batches:
            counts = pdf.groupby(keys, dropna=False).size()
            total = counts if total is None else total.add(counts, fill_value=0)
            total = _reduce_to_k(total, k)
        if total is not None and len(total):
            frame = total.rename("n_est").reset_index()
            frame["n_est"] = frame["n_est"].astype("int64")
            yield frame[keys + ["n_est"]]

    partial = df.select(*keys).mapInPandas(summarize, out_schema)
    # Read twice below; at most k rows per partition of the input.
    merged = partial.groupBy(*keys).agg(F.sum("n_est").alias("n_est")).checkpoint()
    ranked = merged.orderBy(F.col("n_est").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("n_est").alias("cut")).first()
    cut = ranked["cut"] if ranked["n"] == k + 1 else 0
    return (merged.withColumn("n_est", F.col("n_est") - F.lit(cut))
            .where(F.col("n_est") > 0))
