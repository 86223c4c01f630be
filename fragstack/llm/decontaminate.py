"""Find benchmark passages in documents, and remove the documents or the passages.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; an item with
fewer words is one window. The windows form a hash table, broadcast while a count
shows that it is small. Documents are scanned word by word inside generated code: a
position whose hash is in the table is verified by comparing the words themselves.
Only verified positions and one marker row per document are shuffled. A larger table is
joined instead: positions travel with their hash alone, and the few that are found meet
their document's words again to be verified.

Null and word-less texts have no words and are never contaminated. Rows that repeat
both id and text each keep a row of their own. An empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import text_hash, words

WINDOW = 13
#: A word before lower-casing, and what stands between two words.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows (about 200 bytes each) up to which the table is broadcast.
BROADCAST_WINDOWS = 500_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: ``len``, ``window`` (its words), ``items`` that hold it and ``h``, its hash."""
    items = (benchmark.select("item_id", words(F.col("text")).alias("w"))
             .filter(F.size("w") > 0).withColumn("len", F.least(F.size("w"), F.lit(window))))
    starts = items.select("item_id", "len", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("len") + 1)).alias("p"))
    return (starts.groupBy("len", F.slice("w", F.col("p"), F.col("len")).alias("window"))
            .agg(F.collect_set("item_id").alias("items"))
            .withColumn("h", F.xxhash64("window")))


def covered_words(hits: Column) -> Column:
    """Number of positions in the union of ``hits``, sorted structs (start, end) with end exclusive."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        hits, start,
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"])


def verified_by_join(scanned: DataFrame, found: DataFrame) -> DataFrame:
    """A marker row (``pos`` 0) for each document and a row for each place in ``found`` that has its window's words."""
    places = found.distinct().groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("pos", "len", "window", "items")).alias("places"))
    rows = scanned.join(places, scanned["doc_id"].eqNullSafe(places["_id"]) & (scanned["text_key"] == places["_key"]), "left")
    marker = F.struct(F.lit(0).alias("pos"), F.lit(0).alias("len"), F.lit(None).cast("array<string>").alias("window"),
                      F.lit(None).cast(dict(found.dtypes)["items"]).alias("items"))
    true = F.filter(F.coalesce("places", F.array().cast(dict(places.dtypes)["places"])),
                    lambda p: F.slice("w", p["pos"], p["len"]) == p["window"])
    return rows.select("doc_id", "text_key", "w", F.explode(F.concat(F.array(marker), true)).alias("p")).select(
        "doc_id", "text_key", "w", "p.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``hits`` (sorted word spans, end exclusive, from 1), ``items`` (ids found) and ``contaminated``:
    a hit, and hits cover at least a twentieth of the words."""
    table = benchmark_windows(benchmark, window)
    lengths = sorted(r[0] for r in table.select("len").distinct().collect())  # at most `window` values
    scanned = docs.select("doc_id", text_hash(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    # Position 0 is the marker row that keeps documents without hits.
    spots = scanned.select("doc_id", "text_key", "w", F.explode(F.sequence(F.lit(0), F.size("w"))).alias("pos"))
    if len(lengths) > 1:
        spots = spots.withColumn("n", F.explode(F.when(F.col("pos") > 0, F.array(*map(F.lit, lengths)))
                                                .otherwise(F.array(F.lit(0)))))
    else:
        spots = spots.withColumn("n", F.lit(lengths[0] if lengths else window))
    part = F.slice("w", F.greatest(F.col("pos"), F.lit(1)), F.greatest(F.col("n"), F.lit(1)))
    spots = spots.withColumn("probe", F.when(F.col("pos") > 0, F.xxhash64(part)))
    on = (F.col("probe") == F.col("h")) & (F.col("n") == F.col("len"))
    if table.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        joined = spots.join(F.broadcast(table), on, "left")
        hit = (F.col("pos") > 0) & F.col("window").isNotNull() & (part == F.col("window"))
        joined = joined.filter((F.col("pos") == 0) | hit)
    else:
        joined = verified_by_join(scanned, spots.filter("pos > 0").drop("w").join(table, on))
    found = joined.select(
        "doc_id", "text_key", F.size("w").cast("long").alias("n_words"), "pos", "items",
        F.when(F.col("pos") > 0, F.struct(F.col("pos").alias("start"), (F.col("pos") + F.col("len")).alias("end"))).alias("span"))
    per_doc = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count_if(F.col("pos") == 0).cast("int").alias("copies"),
        F.sort_array(F.collect_set("span")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return (per_doc.withColumn("n_hit", covered_words(F.col("hits")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copy", "copies"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated documents; all other rows and columns stay as they are."""
    bad = find_contamination(docs, benchmark, window).filter("contaminated").select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("_text_key", text_hash(F.col("text")))
    bad = bad.toDF("_bad_id", "_bad_key")
    return keyed.join(bad, keyed["doc_id"].eqNullSafe(bad["_bad_id"]) & (keyed["_text_key"] == bad["_bad_key"]),
                      "left_anti").drop("_text_key")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every hit word cut from its text; what stands between words stays."""
    hits = (find_contamination(docs, benchmark, window).filter("n_hit > 0")
            .select(F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"), F.col("hits").alias("_hits"))
            .distinct())
    keyed = docs.withColumn("_text_key", text_hash(F.col("text")))
    joined = keyed.join(hits, keyed["doc_id"].eqNullSafe(hits["_hit_id"]) & (keyed["_text_key"] == hits["_hit_key"]), "left")
    # Words and the gaps between them alternate, so the place of a part tells which word it is.
    parts = F.regexp_extract_all("text", F.lit(f"{CASED_WORD}|{GAP}"), F.lit(0))
    before_first = F.when(F.col("text").rlike(f"^{CASED_WORD}"), 2).otherwise(1)
    numbers = F.flatten(F.transform("_hits", lambda s: F.sequence(s["start"], s["end"] - 1)))
    cut = F.array_distinct(F.transform(numbers, lambda n: 2 * n - before_first))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), cut)
    text = F.array_join(F.transform(kept, lambda i: F.get("_parts", i)), "")
    return (joined.withColumn("_parts", F.when(F.col("_hits").isNotNull(), parts))
            .withColumn("text", F.when(F.col("_hits").isNotNull(), text).otherwise(F.col("text")))
            .select(*docs.columns))
