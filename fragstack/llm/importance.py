"""Draw the documents that resemble a target text collection, by importance resampling.

Runs of words are hashed to a fixed number of buckets. A bucket's gain is the logarithm of how
much more often the target uses it than the documents do, and a document's weight is the sum of
the gains of its runs, read from one array. Adding Gumbel noise, made from the document's id,
turns "take the highest scores" into sampling without replacement in proportion to the
exponential of the weights. A distributed radix sort gives the exact ranks.

A null text has no words. Documents with too few words get a score but are never drawn. A null
id has noise of its own and comes last among equal scores. Rows that repeat an id are scored and
drawn each for itself. Without target texts all documents lean the same way, and noise decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.radix_sort import radix_sorted
from fragstack.llm.text import stored, words

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
LAST = 2**63 - 1


def run_buckets(tokens: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest`` words, repeats included."""
    def of_length(n: int) -> Column:
        starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - (n - 1)))
        runs = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.array_join(F.slice(tokens, i, n), " "))
        return F.transform(tokens if n == 1 else runs, lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))

    return of_length(1) if longest == 1 else F.concat(*[of_length(n) for n in range(1, longest + 1)])


def bucket_counts(hashed: DataFrame, buckets: int) -> list[int]:
    """How many runs fall into each bucket; one number per bucket reaches the driver."""
    counts = [0] * buckets
    for bucket, n in hashed.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """A thousand times the log ratio of a bucket's smoothed shares in target and documents, rounded down."""
    k, all_documents, all_target = len(documents), sum(documents), sum(target)
    return [math.floor(1000 * math.log((t + 1.0) * (all_documents + k) / ((s + 1.0) * (all_target + k))))
            for s, t in zip(documents, target)]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel number made from the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features`` (runs of words), ``weight``, ``score`` and ``rank``.

    ``rank`` counts the drawn documents from 1, highest score first; it is null for the others. Of the
    documents with at least ``min_words`` words, ``percent`` in a hundred are drawn."""
    tokens = words(F.col("text"))
    hashed = lambda df, *keep: df.select(*keep, tokens.alias("w")).select(
        *keep, F.size("w").alias("n_words"), run_buckets(F.col("w"), longest, buckets).alias("buckets"))
    rows = stored(hashed(docs, "doc_id"), "run-buckets")
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(hashed(target), buckets))
    # Written as text, the array becomes one constant of the plan.
    gain_of = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    weight = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda total, b: total + F.get(gain_of, b))
    scored = rows.select("doc_id", "n_words", F.size("buckets").cast("bigint").alias("n_features"), weight.alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
                    .withColumn("row", F.monotonically_increasing_id()), "document-scores")
    able = scored.filter(F.col("n_words") >= min_words)
    ranked = radix_sorted(able.select("row", (-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit(LAST)).alias("id")), ["low", "id"])
    drawn = ranked.filter(F.col("position") <= able.count() * percent // 100).select("row", F.col("position").alias("rank"))
    return scored.join(drawn, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
