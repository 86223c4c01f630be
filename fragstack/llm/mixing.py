"""Mix sources to target weights by weighted sampling without replacement.

A source's target is its share of all words, at most ``MAX_EPOCHS`` times what it has;
what a full source cannot take goes to the others by weight. Whole passes over a source
come first. The fraction that remains is drawn by Efraimidis and Spirakis: a document
with quality weight w and uniform u gets the key ``1 - u ** (1 / w)``, smallest first, and
documents are taken in that order until their words fill the budget.

Keys are uniform numbers made from id and text, so a rerun draws the same documents. The
order within a source is cut into bins of some thousand documents; words are summed per
bin, and only inside bins are documents sorted, so no task holds a whole source. The
result is one cut-off key per source, applied to all documents without a shuffle.

Null texts have no words and are taken 0 times when nothing remains to fill. Null is a
source of its own. Rows that repeat id and text share a key and are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.text import broadcast_if_small, stored, text_hash

MAX_EPOCHS = 3
SHARES = (5, 2, 1)
BIN_DOCUMENTS = 2_000
BROADCAST_SOURCES = 100_000


def n_words(text: Column) -> Column:
    """Number of runs of non-blank characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have the length of natural language, a quarter for others."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(3, 12), 1.0).otherwise(0.25)


def shares_by_name(sources: DataFrame, shares: tuple[int, ...] = SHARES) -> DataFrame:
    """Give the sources of a table with one row per source the ``shares`` in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(shares)
    return sources.withColumn("share", F.get(F.array(*[F.lit(float(s)) for s in shares]), turn))


def set_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a stored table of ``source``, ``source_size`` and ``share``."""
    cap, share = F.col("source_size") * F.lit(float(max_epochs)), F.col("share")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words for each unit of share
    while True:
        full = cap <= share * level
        used, open_share = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, share))).first()
        if not open_share or (raised := (total - (used or 0.0)) / open_share) <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, share * level))
        level = raised


def plan_mix(docs: DataFrame, share_of=shares_by_name, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the number of times the mix takes the row.

    ``share_of`` adds the column ``share`` to a table with one row per source."""
    added = ("size", "source_size", "target", "copies")
    keep = [c for c in docs.columns if c not in added]
    sized = docs.select(*keep, n_words(F.col("text")).alias("size"))
    drawn = F.xxhash64("doc_id", text_hash(F.col("text")), F.lit(17))
    uniform = (F.shiftrightunsigned(drawn, 11).cast("double") + 0.5) / F.lit(float(2**53))
    key = 1 - F.pow(uniform, 1 / quality_weight(F.col("text"), F.col("size")))
    sized = sized.withColumn("_key", key)
    rows = stored(sized.select("source", "size", F.col("_key").alias("key")), "mix-keys")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "mix-sources")
    targets = stored(set_targets(stored(share_of(sources), "mix-shares"), max_epochs), "mix-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = targets.withColumn("bins", F.ceil(F.col("n") / BIN_DOCUMENTS))
    small = broadcast_if_small(targets, BROADCAST_SOURCES)
    rows = rows.join(small, rows["source"].eqNullSafe(small["source"])).select(
        rows["source"], "size", "key", "rest", F.floor(F.col("key") * F.col("bins")).alias("bin"))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), "words", F.coalesce(F.sum("words").over(order), F.lit(0)).alias("before"))
    # The bin in which the budget ends decides the cut-off; the others are whole.
    ends = rows.join(bins, rows["source"].eqNullSafe(bins["s"]) & (rows["bin"] == bins["b"])) \
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    inside = Window.partitionBy("source", "bin").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    cuts = ends.withColumn("start", start).filter(F.col("start") + F.col("size") / 2 <= F.col("rest")) \
        .groupBy("source").agg(F.max("key").alias("cut"))
    last_bin = ends.groupBy("source").agg(F.min("bin").alias("bin"))
    cuts = last_bin.join(cuts, last_bin["source"].eqNullSafe(cuts["source"]), "left").select(
        last_bin["source"].alias("s"), "bin", "cut")
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["s"]), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "passes",
        # Without a document inside the last bin, the bins before it still count.
        F.coalesce(F.col("cut"), F.col("bin") / F.col("bins") - 1e-18, F.lit(-1.0)).alias("_cut"))
    plan = broadcast_if_small(stored(plan, "mix-plan"), BROADCAST_SOURCES)
    return sized.join(plan, sized["source"].eqNullSafe(plan["_source"])).select(
        *keep, "size", "source_size", "target",
        (F.col("passes") + F.when(F.col("_key") <= F.col("_cut"), 1).otherwise(0)).cast("long").alias("copies"))


def mix(docs: DataFrame, share_of=shares_by_name, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed table: each row of ``docs`` as often as the mix takes it."""
    planned = plan_mix(docs, share_of, max_epochs).filter("copies > 0")
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)
