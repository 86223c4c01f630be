"""One id for every name that the site used for a weapon, and weapon history from archived pages.

The site names a weapon twice: by its picture and by a displayed name. Over the years it changed some of
both, so one weapon can appear under several names. There are about as many pairs of names as
weapons, so the steps on pairs are small however many pages there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.functions.time import instant_to_local
from fragstack.operators.scd2 import version_id_of
from fragstack.plans import clean as C
from fragstack.plans import extract as X
from fragstack.session import shared_dir
from fragstack.sources.tables import small_side

NAMES = ["weapon_name", "displayed_name"]
KEY = ["player_id", "weapon_id"]


def linked_groups(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``group``, equal for pairs that share a name directly or through others; NULL links nothing."""
    groups = pairs.withColumn("group", F.row_number().over(Window.orderBy(*NAMES)))
    total = None
    while True:
        for name in NAMES:
            least = F.min("group").over(Window.partitionBy(name))
            groups = groups.withColumn("group", F.when(F.col(name).isNull(), F.col("group")).otherwise(least))
        groups = groups.checkpoint(eager=True)
        before, total = total, groups.agg(F.sum("group")).first()[0]
        if total == before:
            return groups


def unify(pairs: DataFrame, weapon_names: DataFrame, weapon_history: DataFrame) -> DataFrame:
    """``weapon_id`` and ``is_new`` for each pair of names.

    A pair has the id stored for its displayed name, else for its picture's, as pictures have been wrong. Pairs
    without id form groups by shared names. A group takes the id of the pairs with id that share a name
    with it, none if they disagree, and a new id above all stored ones if there are none."""
    shared_dir(pairs.sparkSession)
    ids = weapon_names.groupBy(F.col("weapon_name").alias("_name")).agg(F.min("weapon_id").alias("_id")).filter("_name is not null")
    for name in reversed(NAMES):
        found = small_side(ids.withColumnsRenamed({"_name": name, "_id": f"_{name}_id"}))
        pairs = pairs.join(found, name, "left")
    pairs = pairs.select(*NAMES, F.coalesce("_displayed_name_id", "_weapon_name_id").alias("weapon_id")).checkpoint(eager=True)
    settled, groups = pairs.filter("weapon_id is not null"), linked_groups(pairs.filter("weapon_id is null").select(*NAMES))
    near = reduce(DataFrame.unionByName, [groups.join(settled.select(name, "weapon_id"), name).select("group", "weapon_id") for name in NAMES])
    near = near.groupBy("group").agg(F.min("weapon_id").alias("low"), F.max("weapon_id").alias("high"))
    top = max(t.agg(F.max("weapon_id")).first()[0] or 0 for t in (weapon_names, weapon_history))
    order = [F.asc_nulls_last("w"), F.asc_nulls_last("d")]
    of_group = groups.groupBy("group").agg(F.min("weapon_name").alias("w"), F.min("displayed_name").alias("d")).join(near, "group", "left")
    alone = F.col("low").isNull()
    new = F.row_number().over(Window.partitionBy(alone).orderBy(*order)) + F.lit(top)
    of_group = of_group.select("group", alone.alias("is_new"), F.when(alone, new).when(F.col("low") == F.col("high"), F.col("low")).alias("weapon_id"))
    return settled.withColumn("is_new", F.lit(False)).unionByName(groups.join(of_group, "group").select(*NAMES, "weapon_id", "is_new")) \
        .select(*NAMES, F.col("weapon_id").cast("bigint"), "is_new")


def name_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(*NAMES).filter("weapon_name is not null or displayed_name is not null").distinct()


def unified_names(site_pages: DataFrame, archive: DataFrame, weapon_names: DataFrame, weapon_history: DataFrame) -> DataFrame:
    """The weapon id of every pair of names in the current and the archived pages."""
    # Page ids are unique within a table only, so each table is read on its own.
    pairs = name_pairs(X.weapon_rows_by_run(site_pages)).union(name_pairs(X.weapon_rows_by_run(archive))).distinct()
    return unify(pairs, weapon_names, weapon_history)


def archived_versions(counts: DataFrame, weapon_history: DataFrame) -> DataFrame:
    """Versions that ``counts`` (player_id, weapon_id, at, kills, headshots) show before the history of their key begins.

    Each change opens a version; ``last`` marks the one that meets the stored history, if there is any."""
    begins = weapon_history.groupBy(*KEY).agg(F.min("valid_from").alias("_begin"))
    earlier = counts.join(begins, KEY, "left").filter(F.col("_begin").isNull() | (F.col("at") < F.col("_begin")))
    in_turn = Window.partitionBy(*KEY).orderBy("at")
    values = F.struct("kills", "headshots")
    versions = earlier.withColumn("_before", F.lag(values).over(in_turn)).filter(~F.col("_before").eqNullSafe(values))
    following = F.lead("at").over(in_turn)
    return versions.select(*KEY, "kills", "headshots", F.col("at").alias("valid_from"),
                           F.coalesce(following, F.col("_begin")).alias("valid_to"),
                           (following.isNull() & F.col("_begin").isNotNull()).alias("last"))


def backfill(counts: DataFrame, weapon_history: DataFrame) -> DataFrame:
    """The whole history extended back in time by ``counts``.

    If the stored version that an archived one meets has the same counts, it starts earlier instead."""
    shared_dir(counts.sparkSession)
    versions = archived_versions(counts, weapon_history).checkpoint(eager=True)
    first = Window.partitionBy(*KEY, "valid_from").orderBy("scd_id")
    meets = weapon_history.withColumn("_n", F.row_number().over(first)).filter("_n = 1").select(
        *KEY, "kills", "headshots", F.col("valid_from").alias("valid_to"), "scd_id")
    joined = versions.filter("last").join(meets, [*KEY, "kills", "headshots", "valid_to"]).select(
        *KEY, "scd_id", F.col("valid_from").alias("_earlier")).checkpoint(eager=True)
    stored = weapon_history.join(joined, [*KEY, "scd_id"], "left").withColumn("valid_from", F.coalesce("_earlier", "valid_from"))
    new = versions.join(joined.select(*KEY, F.col("_earlier").alias("valid_from")), [*KEY, "valid_from"], "left_anti")
    new = new.withColumn("scd_id", version_id_of([F.col(k) for k in KEY], F.col("valid_from"))) \
        .withColumn("updated_at", F.col("valid_from")).withColumn("created_at", F.col("valid_from"))
    return stored.select(*weapon_history.columns).unionByName(new.select(*weapon_history.columns))


def write_backfilled(site_pages: DataFrame, archive: DataFrame, weapon_names: DataFrame, weapon_history: DataFrame,
                     out_dir: str) -> DataFrame:
    """Extend the weapon history by the archived pages and write it, the weapon dimension with its new weapons,
    and the rows without weapon id below ``out_dir``. Returns the history as written."""
    spark = archive.sparkSession
    ids = unified_names(site_pages, archive, weapon_names, weapon_history).checkpoint(eager=True)
    rows = C.weapon_counts(X.weapon_rows_by_run(archive), "fetched_at", "displayed_name")
    r, i = rows.alias("r"), small_side(ids).alias("i")
    same: Column = reduce(lambda a, b: a & b, [F.col(f"r.{n}").eqNullSafe(F.col(f"i.{n}")) for n in NAMES])
    known = r.join(i, same, "left").select("r.*", "i.weapon_id")
    known.write.parquet(f"{out_dir}/archived_rows")
    known = spark.read.schema(known.schema).parquet(f"{out_dir}/archived_rows")
    known.filter("weapon_id is null").write.parquet(f"{out_dir}/set_aside")
    name = F.coalesce(F.min("weapon_name"), F.min("displayed_name")).alias("weapon_name")
    weapon_names.select("weapon_id", "weapon_name").unionByName(
        ids.filter("is_new").groupBy("weapon_id").agg(name)).write.parquet(f"{out_dir}/weapon_names")
    counts = known.filter("weapon_id is not null").groupBy(*KEY, instant_to_local("fetched_at").alias("at")).agg(
        F.sum("frags").alias("kills"), F.sum("headshots").alias("headshots"))
    history = backfill(counts, weapon_history)
    history.write.parquet(f"{out_dir}/weapon_history")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/weapon_history")
