"""Connected components of an undirected graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of ``edges`` (columns ``a`` and ``b``) to ``root``, the smallest node it is linked to.

    Each pass takes the smallest root among the neighbours and then the root of that
    root, so long chains shorten quickly. Every pass is written to the shared folder;
    only the number of changes reaches the driver."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        met = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        moved = stored(met.join(above, F.col("next") == F.col("up")).select(
            "node", F.least("next", "top").alias("root"), (F.least("next", "top") != F.col("root")).alias("changed")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("changed").isEmpty():
            return roots
