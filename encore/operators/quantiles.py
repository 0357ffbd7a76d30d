"""Exact nearest-rank percentiles without gathering a group in one task.

For a group of N values, the q-th percentile is the smallest value v with at
least ceil(q * N) values at or below v.  Values are first counted per
distinct value (so repeated values collapse), then grouped into fixed-width
bins.  Prefix sums over the bins of a group (bounded by the value range
over the bin width) locate the bin holding each target rank, and only the
distinct values of that bin are ranked.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str, qs: list, bin_width: float,
                      prefix: str | None = None) -> DataFrame:
    """(group, <prefix>_p<q> for each q) with exact nearest-rank percentiles of
    the non-null ``value`` per ``group``."""
    prefix = prefix or value
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
              .withColumn("__bin", F.floor(F.col(value) / F.lit(bin_width))))
    bins = counts.groupBy(group, "__bin").agg(F.sum("__c").alias("__n_bin"))
    before = Window.partitionBy(group).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(group)
    bins = bins.select(group, "__bin", "__n_bin",
                       F.coalesce(F.sum("__n_bin").over(before), F.lit(0)).alias("__before"),
                       F.sum("__n_bin").over(total).alias("__n"))
    targets = reduce(DataFrame.unionByName, [
        bins.select(group, "__bin", "__before", "__n_bin",
                    F.lit(q).alias("__q"), F.ceil(F.lit(q) * F.col("__n")).alias("__r"))
        for q in qs])
    targets = targets.where((F.col("__r") > F.col("__before"))
                            & (F.col("__r") <= F.col("__before") + F.col("__n_bin")))
    inside = counts.join(targets, [group, "__bin"])
    upto = Window.partitionBy(group, "__q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("__cum", F.col("__before") + F.sum("__c").over(upto))
    picked = (ranked.where(F.col("__cum") >= F.col("__r"))
              .groupBy(group, "__q").agg(F.min(value).alias("__v")))
    wide = picked.groupBy(group).pivot("__q", qs).agg(F.first("__v"))
    return wide.select(group, *[F.col(f"`{q}`").alias(f"{prefix}_p{round(q * 100)}") for q in qs])
