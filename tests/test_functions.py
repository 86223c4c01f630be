"""Column functions: rounding ties, Unicode white space, numbers, entities, labels."""

import pytest
from pyspark.sql import functions as F

from fragstack.functions import text as T
from fragstack.functions.ratios import rounded_ratio, safe_ratio
from fragstack.functions.time import server_text_to_local


def one(spark, expr, schema="a string"):
    return spark.createDataFrame([(None,)], schema).select(expr.alias("v")).first()["v"]


def test_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (10, 0), (None, 3), (3, None), (0, 5)], "a long, b long")
    got = [r.v for r in df.select(safe_ratio("a", "b").alias("v")).collect()]
    assert got == [1.01, 0.13, 1.0, 1.0, 1.0, 0.0]


def test_exact_ratio_matches_python_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal
    pairs = [(a, b) for a in range(0, 120) for b in range(1, 60)]
    df = spark.createDataFrame(pairs, "a long, b long").select("a", "b", rounded_ratio("a", "b").alias("v"))
    for a, b, v in df.collect():
        want = float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert v == want, (a, b, v, want)


def test_strip_and_tokens_use_unicode_white_space(spark):
    # Made-up text with a no-break space, an ideographic space and a tab.
    s = "  I killed　Foo\twith awp \n"
    df = spark.createDataFrame([(s,)], "a string")
    row = df.select(T.strip("a").alias("s"), T.tokens("a").alias("t"), T.tok("a", -1).alias("last")).first()
    assert row.s == s.strip()
    assert row.t == s.split()
    assert row.last == "awp"


def test_numbers_take_commas_and_signs_and_reject_junk(spark):
    df = spark.createDataFrame([("1,234",), (" -71 ",), ("+5",), ("12a",), ("",), (None,)], "a string")
    assert [r.v for r in df.select(T.try_number("a").alias("v")).collect()] == [1234, -71, 5, None, None, None]


def test_strict_number_fails_naming_the_row(spark):
    df = spark.createDataFrame([("x1",)], "a string")
    with pytest.raises(Exception, match="row 7"):
        df.select(T.number("a", "kills", F.lit("7"))).collect()


def test_entities_decode_once(spark):
    df = spark.createDataFrame([("a&amp;b &lt;c&gt; &#1092;&#x444; &amp;lt; &unknown; & x",)], "a string")
    assert df.select(T.decode_entities("a").alias("v")).first().v == "a&b <c> фф &lt; &unknown; & x"


def test_named_and_invalid_references(spark):
    text = "&eacute;&hellip;&copy;&#233;&#xE9;|&#9999999;&#0;&#xD800;|&nosuch;&amp;lt;"
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(T.decode_entities("a").alias("v")).first().v == "é…©éé|���|&nosuch;&lt;"


def test_server_times_do_not_depend_on_the_session_zone(spark):
    # Warsaw skips 02:30 on that day, Moscow does not.
    df = spark.createDataFrame([("2025-03-30 02:30:00",), (" 2025-01-05 12:00:00 ",)], "a string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Warsaw"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = [str(r.v) for r in df.select(server_text_to_local("a", F.col("a")).alias("v")).collect()]
            assert got == ["2025-03-30 00:30:00", "2025-01-05 10:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
