"""Dense, repeatable surrogate keys without a single-task global sort.

The rows are range-partitioned and sorted once and materialized.  A row's id
is then its position in its partition plus the sizes of the partitions before,
which is one number per partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # of monotonically_increasing_id; the partition number stands above them


def with_dense_ids(df: DataFrame, id_col: str, order_cols: list, start: int = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in the order of
    ``order_cols`` (ascending, nulls first).

    If ``order_cols`` are all columns, tied rows are identical and the result
    is the same under any partitioning.  The result is range-partitioned and
    sorted by id, so it can be written as it is.  Choosing the ranges reads the
    input an extra time; materialize it first when it is expensive.
    """
    place = "__place"
    rows = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
            .withColumn(place, F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(place, _POSITION_BITS)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
               .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")))
    position = F.col(place).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (rows.join(F.broadcast(offsets), part == F.col("__part"))  # one row per partition
            .select((F.lit(start).cast("long") + F.col("__offset") + position).alias(id_col), *df.columns))
