"""Constraint checks the storage layer does not enforce: NOT NULL, declared
primary keys and foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table breaks a declared constraint and must not be written."""


def null_counts(df: DataFrame, columns: list) -> dict:
    """Number of NULLs per column, from one aggregate pass."""
    row = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in columns]).first()
    return {c: int(row[c] or 0) for c in columns}


def require_not_null(df: DataFrame, columns: list, table: str) -> None:
    """Raise ConstraintViolation if any of ``columns`` holds a NULL.

    The check is an explicit aggregate so the optimizer cannot prune it away.
    """
    bad = {c: n for c, n in null_counts(df, columns).items() if n}
    if bad:
        raise ConstraintViolation(f"{table}: NULL in NOT NULL column(s) {bad}")


def split_not_null(df: DataFrame, columns: list) -> tuple[DataFrame, DataFrame]:
    """Rows with all ``columns`` filled, and the rows breaking NOT NULL."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, n_rows) for non-null key values on two or more rows."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def orphan_rows(fact: DataFrame, fact_key: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose non-null ``fact_key`` has no match in ``dimension``."""
    keys = dimension.select(F.col(dim_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return (fact.where(F.col(fact_key).isNotNull())
                .join(keys, fact[fact_key] == keys["__k"], "left_anti"))
