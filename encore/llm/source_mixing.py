"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled.  A copy of a document finishes at the
virtual time (words of its source up to and including it) / (weight of the
source).  All copies are sorted by that time and taken until the word budget
is used up, so at any point every source has had its weighted share.  A source
whose allowed repeats are used up drops out and the others go on, which hands
its share to them by weight.

The shuffle order comes from a hash of the document.  What a source gives is
therefore a number of whole passes and a hash up to which the last pass goes,
one row per source, and texts never have to be sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BROADCAST_SOURCES = 50_000  # some megabytes
CELLS = 1 << 10  # pieces of a source's shuffled order that are summed apart
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """What the mix needs of each document: its source, size in words, and place in the shuffled source."""
    return docs.select("doc_id", "source", source_key().alias("source_key"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text", F.lit("mix")).alias("place"))


def source_key() -> Column:
    """A join key that is never null: ``=`` and the name, or an empty string for null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def cycling_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source_key, weight): the weights of ``cycle`` in turn, sources by code point and null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(order) - 1) % len(cycle)
    return sources.select("source_key", F.element_at(F.array(*map(F.lit, cycle)), at + 1).alias("weight"))


def targets(sources: DataFrame, budget: int, max_copies: int) -> DataFrame:
    """Add each source's ``target`` words to (source, words, weight).

    Shares follow the weights; no target is above ``max_copies`` times the
    source's words, and what is cut off goes to the others by weight."""
    limit = max_copies * F.col("words")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # If the sources before this one are at their limit, the others finish at this time.
    level = sources.withColumn("time", (F.lit(budget) - full) / open_weight)
    time = level.where(F.col("time") <= limit / F.col("weight")).agg(F.max("time")).first()[0]
    share = limit if time is None else F.least(limit, F.col("weight") * F.lit(time))
    return sources.withColumn("target", share.cast("double"))


def source_cuts(sizes: DataFrame, weights: DataFrame, budget: int, max_copies: int) -> DataFrame:
    """(source_key, passes, last): each source gives ``passes`` whole passes, then its documents up to place ``last``.

    ``sizes`` has (source_key, place, size), ``weights`` (source_key, words, weight)."""
    cells = sizes.where("size > 0").withColumn("cell", F.shiftright("place", 54))
    order = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (cells.groupBy("source_key", "cell").agg(F.sum("size").alias("n"))
               .withColumn("earlier", F.coalesce(F.sum("n").over(order), F.lit(0))).drop("n"))
    within = Window.partitionBy("source_key", "cell").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    done = (cells.withColumn("in_cell", F.sum("size").over(within)).join(earlier, ["source_key", "cell"])
            .join(weights, "source_key")
            .withColumn("passes", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
            .select("source_key", "passes", F.col("place").alias("last"), "size",
                    ((F.col("passes") * F.col("words") + F.col("earlier") + F.col("in_cell")) / F.col("weight")).alias("finish")))
    queue = (done.repartitionByRange("finish", "source_key", "last").withColumn("part", F.spark_partition_id()).checkpoint())
    room, edge, taken = budget, None, 0
    for row in queue.groupBy("part").agg(F.sum("size").alias("n")).orderBy("part").collect():  # a row per partition
        if row["n"] > room:
            edge = row["part"]
            break
        room, taken = room - row["n"], row["part"] + 1
    whole = queue.where(F.col("part") < taken)
    if edge is not None:
        run = Window.partitionBy("part").orderBy("finish", "source_key", "last").rowsBetween(Window.unboundedPreceding, 0)
        part = queue.where(F.col("part") == edge).withColumn("sum", F.sum("size").over(run))
        whole = whole.unionByName(part.where(F.col("sum") <= room).drop("sum"))
    return (whole.groupBy("source_key").agg(F.max(F.struct("passes", "last")).alias("end"))
            .select("source_key", "end.passes", "end.last"))


def plan_mix(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), budget: int | None = None,
             max_copies: int = 3) -> DataFrame:
    """(source_key, words, target, passes, last): what each source gives to a mix of ``budget`` words.

    ``sizes`` comes from ``measured`` and is read several times.  The default
    budget is the number of words of all documents."""
    sources = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("words"))
    sources = sources.join(cycling_weights(sources, cycle), "source_key").checkpoint()
    if budget is None:
        budget = sources.agg(F.sum("words")).first()[0] or 0
    cuts = source_cuts(sizes, sources.select("source_key", "words", "weight"), budget, max_copies)
    plan = (targets(sources, budget, max_copies).join(cuts, "source_key", "left")
            .select("source_key", "words", "target", "passes", "last").checkpoint())
    # Sent to all tasks while it is small, so that documents need not be dealt by source.
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def copies_taken() -> Column:
    """How often the mix takes a document, from the columns of ``measured`` joined with the plan."""
    return F.coalesce(F.col("passes") + (F.col("place") <= F.col("last")).cast("int"), F.lit(0))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), budget: int | None = None,
                max_copies: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, lang, source, n_chars), each as often as it is taken.

    Texts without words have no size; they come along once per pass."""
    docs = docs.select(*COLUMNS)
    plan = plan_mix(measured(docs).checkpoint(), cycle, budget, max_copies)
    keyed = docs.select(*COLUMNS, source_key().alias("source_key"), F.xxhash64("doc_id", "text", F.lit("mix")).alias("place"))
    return (keyed.join(plan, "source_key")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies_taken()))).select(*COLUMNS))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix as large as the corpus.

    Sources weigh 1, 2, 3 in turn and repeat at most 3 times.  Null texts and
    texts without words have size 0 and give nothing; a null source is a
    source of its own.  Rows equal in doc_id and text are taken together.
    """
    sizes = measured(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    return sizes.join(plan_mix(sizes), "source_key").select(
        "doc_id", "size", F.col("words").alias("source_size"), "target", (F.col("size") * copies_taken()).alias("taken"))
