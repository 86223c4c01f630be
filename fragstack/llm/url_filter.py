"""Allow or block URLs by rules, and by a character model where no rule fits.

URLs that the rules decide are the examples: one Markov model learns the accepted, another
the rejected. Each predicts a character from up to four before it and mixes all shorter
contexts by Witten-Bell smoothing, so a context counts by how well it is known. A URL's score is the
difference of both log-likelihoods for each character. A fifth of the hosts is kept out of
the models; on them the limit is set at which the fewest of either kind are misjudged.

The models are tables of character sequences. Only distinct sequences are looked up, each
gets one weight, and a URL's score is a mean of weights. A null URL is the empty text, with
an empty host and path. Without examples of both kinds, URLs that no rule fits are allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import ascii_lower, stored

#: Rules in the form host/path; a rule fits its host and all subdomains.
ALLOW = ("com/", "www.example.com/en/")
BLOCK = ("example.com/en/", "net/es/", "net/fr/")
ORDER = 5
START, STOP = "\x02", "\x03"
#: Characters that a context without examples predicts alike.
ALPHABET = len(string.printable)
#: Scores are rounded to this fraction when the limit is set.
STEP = 0.02


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path; both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return (ascii_lower(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)),
            F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def sequences(urls: DataFrame, *keep: str) -> DataFrame:
    """Every run of ``ORDER`` characters of ``url``, as ``gram``; the first ones start before the text."""
    text = F.concat(F.lit(START * (ORDER - 1)), ascii_lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^.*?://", "")), F.lit(STOP))
    padded = urls.select(*keep, text.alias("t"))
    at = F.explode(F.sequence(F.lit(1), F.length("t") - (ORDER - 1))).alias("i")
    return padded.select(*keep, "t", at).select(*keep, F.substring("t", F.col("i"), F.lit(ORDER)).alias("gram"))


def endings(grams: DataFrame, *keep: str) -> DataFrame:
    """Each sequence with its last 1 to ``ORDER`` characters, ``part``, and what precedes the last one, ``context``."""
    each = grams.select(*keep, "gram", F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("n"))
    part = F.right("gram", F.col("n"))
    return each.select(*keep, "gram", "n", part.alias("part"), F.left(part, F.col("n") - 1).alias("context"))


def weigh(grams: DataFrame, examples: DataFrame) -> DataFrame:
    """``weight`` of each ``gram``: log probability of its last character when accepted, less that when rejected."""
    seen = sequences(examples, "accepted").groupBy("gram").agg(
        F.count_if(F.col("accepted")).alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    parts = stored(endings(seen, "yes", "no").groupBy("n", "part", "context").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")), "url-parts")
    contexts = parts.groupBy("n", "context").agg(
        F.sum("yes").alias("all_yes"), F.count_if(F.col("yes") > 0).alias("kinds_yes"),
        F.sum("no").alias("all_no"), F.count_if(F.col("no") > 0).alias("kinds_no"))
    looked_up = (endings(grams).join(parts.drop("context"), ["n", "part"], "left").join(contexts, ["n", "context"], "left")
                 .na.fill(0).groupBy("gram").agg(F.sort_array(F.collect_list(F.struct(
                     "n", "yes", "all_yes", "kinds_yes", "no", "all_no", "kinds_no"))).alias("orders")))

    def log_probability(kind: str) -> Column:
        def longer(p: Column, o: Column) -> Column:
            known = o[f"all_{kind}"] + o[f"kinds_{kind}"]
            return F.when(known > 0, (o[kind] + o[f"kinds_{kind}"] * p) / known).otherwise(p)
        return F.log(F.aggregate("orders", F.lit(1.0 / ALPHABET), longer))

    return looked_up.select("gram", (log_probability("yes") - log_probability("no")).alias("weight"))


def limit_for(scored: DataFrame) -> float:
    """The score at which examples are told apart best, from counts per rounded score."""
    level = F.floor(F.col("score") / STEP)
    counts = sorted(scored.groupBy(level.alias("level")).agg(
        F.count_if(F.col("accepted")), F.count_if(~F.col("accepted"))).collect())  # scores span a few hundred levels
    yes, no = sum(c[1] for c in counts), sum(c[2] for c in counts)
    if not yes or not no:
        return 0.0
    best, limit, lost, caught = 1.0, 0.0, 0, 0
    for level, accepted, rejected in counts:
        if (wrong := lost / yes + 1 - caught / no) < best:
            best, limit = wrong, level * STEP
        lost, caught = lost + accepted, caught + rejected
    return limit


def judge_urls(pages: DataFrame, allow: tuple[str, ...] = ALLOW, block: tuple[str, ...] = BLOCK) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` (where no rule fits) and ``verdict``, allow or block."""
    host, path = host_and_path(F.col("url"))
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    ruled = pages.select(*keep, host.alias("host"), path.alias("path")) \
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), (*allow, *block)))
    accepted = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow))
    urls = stored(ruled.select("url", "host", accepted.alias("accepted")).distinct()
                  .withColumn("held", F.pmod(F.xxhash64("host"), F.lit(5)) == 0).withColumn("id", F.xxhash64("url")), "urls")
    examples = urls.filter("accepted is not null and not held")
    asked = stored(sequences(urls.filter("accepted is null or held"), "id").groupBy("id", "gram").count(), "url-sequences")
    weights = weigh(asked.select("gram").distinct(), examples)
    scores = stored(asked.join(weights, "gram").groupBy("id").agg(
        (F.sum(F.col("weight") * F.col("count")) / F.sum("count")).alias("score")), "url-scores")
    limit = limit_for(scores.join(urls.filter("accepted is not null"), "id"))
    undecided = ruled.withColumn("_id", F.when(F.col("rule").isNull(), F.xxhash64("url")))
    joined = undecided.join(scores.withColumnRenamed("id", "_id"), "_id", "left")
    verdict = F.coalesce(accepted, F.col("score") >= limit, F.lit(True))
    return joined.select(*keep, "host", "path", "rule", "score", F.when(verdict, "allow").otherwise("block").alias("verdict"))
