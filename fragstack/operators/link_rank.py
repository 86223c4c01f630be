"""Weighted link ranking (PageRank) over a node and edge table, iterated on Spark.

With uniform teleport and dangling mass spread uniformly, the scores are
proportional to the solution of y = (1-d)/N + d * P^T y in which dangling
mass is simply dropped; dividing by the sum restores it. So each iteration is
one join of the edges with the current values on the source node and one
aggregation on the destination, and uses the previous values only once: a
run of lazy steps keeps a linear plan. The edge table is partitioned by
source once and reused; lineage is cut with a reliable checkpoint every few
steps, and the only value collected is the change between checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragstack.session import shared_dir


def link_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, rtol: float = 1e-7,
              max_iter: int = 400, check_every: int = 10) -> DataFrame:
    """Scores ``s`` with s(x) = (1-d)/N + d * (sum_v s(v) w(v,x)/W(v) + dangling mass / N), summing to 1.

    ``nodes(node)`` lists every node once; ``edges(src, dst, weight)`` holds
    positive weights. Iteration stops when no node's normalised score changed
    by more than ``rtol`` relative over ``check_every`` steps; after ``max_iter``
    steps without that it fails. The test is per node, so it holds however many nodes there
    are (every score is at least (1-d)/N)."""
    spark = nodes.sparkSession
    shared_dir(spark)  # reliable checkpoints go to the cluster's shared folder
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("player_id"), F.lit(0.0).alias("score"))
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).filter(F.col("weight") > 0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    # Transition probabilities w/W(v), partitioned by source to line up with the values.
    links = (edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
             .repartition(parts, "src").checkpoint(eager=True))
    base = nodes.select("node").repartition(parts, "node").checkpoint(eager=True)
    teleport = (1.0 - damping) / n

    def step(cur: DataFrame) -> DataFrame:
        flow = (cur.select(F.col("node").alias("src"), "y").join(links, "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("y") * F.col("p")).alias("_in")))
        return base.join(flow, "node", "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y"))

    def normalised(values: DataFrame) -> tuple[DataFrame, float]:
        total = values.agg(F.sum("y")).first()[0]
        return values.select("node", (F.col("y") / F.lit(total)).alias("s")), total

    values = base.select("node", F.lit(1.0 / n).alias("y"))
    prev_s, _ = normalised(values)
    done = 0
    while done < max_iter:
        for _ in range(min(check_every, max_iter - done)):
            values = step(values)
            done += 1
        values = values.checkpoint(eager=True)
        cur_s, _ = normalised(values)
        change = (cur_s.alias("a").join(prev_s.alias("b"), "node")
                  .agg(F.max(F.abs(F.col("a.s") - F.col("b.s")) / F.col("a.s"))).first()[0])
        prev_s = cur_s
        if change is not None and change < rtol:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_iter} steps; raise max_iter")
    return prev_s.select(F.col("node").alias("player_id"), F.col("s").alias("score"))
