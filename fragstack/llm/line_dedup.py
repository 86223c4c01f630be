"""Drop lines that several documents share, except in the first document that holds them.

Lines are compared by a key: blanks stripped at both ends, A-Z lower-cased. Keys are
hashed to 128 bits; documents are counted per hash after one row per hash and document
remains, so a line found everywhere is summed up before it is shuffled. Texts move once,
to meet the positions of their dropped lines.

A null or empty text is one empty line. A document is known by its id: rows that repeat
an id count as one document, and a null id comes last in the order of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import BLANKS, ascii_lower, text_hash

MIN_LENGTH = 10
MIN_DOCUMENTS = 2
LAST = 2**63 - 1


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Hashes (``h1``, ``h2``) found in at least ``min_documents`` documents, with the first, ``keeper``."""
    once = lines.select("h1", "h2", "place").distinct()
    return (once.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("keeper"))
            .filter(F.col("n") >= min_documents).select("h1", "h2", "keeper"))


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` put together from the lines that stay, plus ``n_lines`` and ``n_dropped``.

    Lines whose key has fewer than ``min_length`` code points always stay."""
    place = F.coalesce(F.col("doc_id"), F.lit(LAST))
    lines = docs.select(place.alias("place"), text_hash(F.col("text")).alias("text_key"),
                        F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
    key = line_key(F.col("line"))
    lines = (lines.withColumn("key", key).filter(F.length("key") >= min_length)
             .select("place", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2")))
    dropped = (lines.join(shared_lines(lines, min_documents), ["h1", "h2"]).filter(F.col("place") > F.col("keeper"))
               .groupBy(F.col("place").alias("_place"), F.col("text_key").alias("_text_key"))
               .agg(F.collect_set("pos").alias("_dropped")))
    joined = docs.join(dropped, (place == F.col("_place")) & (text_hash(F.col("text")) == F.col("_text_key")), "left")
    lines_of = joined.withColumn("_lines", split_lines(F.col("text")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return lines_of.select(
        *[c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
        F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
