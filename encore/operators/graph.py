"""Graph algorithms as iterated DataFrame joins.

Both algorithms keep one row per node and one per edge, repeat a
join-and-aggregate round until convergence, and checkpoint every round so
the lineage stays short and a lost executor recomputes one round only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 32  # keys over which the nodes of one label are dealt


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (any orderable type, e.g. a struct).  Each round lowers every
    label to the smallest label among its neighbours and then jumps it to
    the label of its label, which roughly halves path lengths per round.
    The edges are materialized once; each round carries the previous label
    along, so detecting convergence needs no extra join.

    A large component is one label on many nodes.  Its nodes are therefore
    dealt over ``SPREAD`` keys, and the label of a label is looked up once for
    each key in use, not for each node.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        via_edges = (both.join(labels.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nbr")))
        lowered = (labels.join(via_edges, "node", "left")
                   .select("node", F.col("label").alias("old"),
                           F.least("label", F.coalesce("nbr", "label")).alias("label"),
                           F.pmod(F.xxhash64("node"), F.lit(SPREAD)).alias("key")))
        hop = lowered.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        lower = (lowered.groupBy("label").agg(F.collect_set("key").alias("keys"))
                 .join(hop, "label").where("hop < label")
                 .select("label", "hop", F.explode("keys").alias("key")))
        jumped = (lowered.join(lower, ["label", "key"], "left")
                  .select("node", "old", F.least("label", F.coalesce("hop", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if not changed:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 1000) -> DataFrame:
    """(node, rank) of weighted PageRank over ``edges`` (src, dst, weight).

    Nodes are all edge ends.  Rank mass of nodes without out-weight is spread
    evenly over all nodes.  Iterates the linear map until the L1 change is
    below ``tol``; ranks sum to 1.  Each round is one join of the edges with
    the ranks and one aggregate that yields both the change and the next
    round's dangling mass; the new ranks are checkpointed, since each round
    reads the previous one twice and its plan would otherwise double.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("share")).checkpoint())
    ends = (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    nodes = (ends.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                       "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint())
    n = nodes.count()
    state = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = state.where(~F.col("has_out")).count() / n
    for _ in range(max_rounds):
        inflow = (links.join(state.select(F.col("node").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("node"))
                  .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (state.join(inflow, "node", "left")
               .select("node", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        state = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return state.select("node", "rank")
    raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
