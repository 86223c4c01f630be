"""Fetched pages of the statistics site: kinds, runs, tables and rows.

Every page is parsed once, inside the JVM, into an array of data tables, each
an array of rows ``struct(text, href, src)``: the row's text content (tags
removed, character references decoded, outer white space stripped, inner
newlines and tabs kept), the href of its first link and the src of its first
image. Pages are independent, so parsing is a narrow map over the scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragstack.functions.text import col_of, decode_entities, strip, try_cast
from fragstack.functions.time import instant_to_local
from fragstack.session import shared_dir
from fragstack.sources.tables import read_table, small_side

DATA_TABLE = (
    "(?is)<table\\b[^>]*?\\bclass\\s*=\\s*(?:\"[^\"]*(?<![\\w-])data-table(?![\\w-])[^\"]*\""
    "|'[^']*(?<![\\w-])data-table(?![\\w-])[^']*')[^>]*>(.*?)</table\\s*>"
)
DATA_TABLE_TAG = DATA_TABLE.split("(.*?)")[0]
TABLE_ROW = "(?is)<tr\\b[^>]*>(.*?)</tr\\s*>"
ANY_TAG = "(?s)<[^>]*>"
LINK_TAG = "(?is)<a\\b[^>]*>"
IMAGE_TAG = "(?is)<img\\b[^>]*>"

# Page kinds by URL parameters, as (kind, mode, tab).
PAGE_KINDS = [
    ("ranking", "players", None),
    ("profile", "playerinfo", "general_aliases"),
    ("actions", "playerinfo", "playeractions_teams"),
    ("weapons", "playerinfo", "weapons"),
    ("opponents", "playerinfo", "killstats"),
    ("sessions", "playersessions", None),
    ("history", "playerhistory", None),
]


def url_param(url: Column | str, name: str) -> Column:
    """Value of a query parameter, NULL when absent."""
    u = col_of(url)
    pattern = f"[?&]{name}=([^&#]*)"
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1))


def page_kind(url: Column | str) -> Column:
    mode, tab = url_param(url, "mode"), url_param(url, "tab")
    expr = None
    for kind, m, t in PAGE_KINDS:
        cond = (mode == m) if t is None else ((mode == m) & (tab == t))
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("other")


def attribute(tag: Column, name: str) -> Column:
    """Value of an HTML attribute of one tag, entities decoded; NULL when absent."""
    pattern = f"(?is)(?<![\\w-]){name}\\s*=\\s*(?:\"([^\"]*)\"|'([^']*)'|([^\\s\"'>]+))"
    value = F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])
    return F.when(tag.rlike(pattern), decode_entities(value))


def first_attribute(inner: Column, tag_pattern: str, name: str) -> Column:
    tag = F.regexp_extract(inner, tag_pattern, 0)
    return F.when(tag != "", attribute(tag, name))


def row_text(inner: Column) -> Column:
    return strip(decode_entities(F.regexp_replace(inner, ANY_TAG, "")))


def parse_tables(html: Column | str, links: bool = True) -> Column:
    """array<array<struct<text, href, src>>> of the page's data tables in document order."""
    def parse_row(inner: Column) -> Column:
        fields = [row_text(inner).alias("text")]
        if links:
            fields += [first_attribute(inner, LINK_TAG, "href").alias("href"),
                       first_attribute(inner, IMAGE_TAG, "src").alias("src")]
        return F.struct(*fields)

    def parse_table(inner: Column) -> Column:
        return F.transform(F.regexp_extract_all(inner, F.lit(TABLE_ROW), 1), parse_row)

    return F.transform(F.regexp_extract_all(col_of(html), F.lit(DATA_TABLE), 1), parse_table)


def table_rows(tables: Column, i: int) -> Column:
    """Rows of data table ``i``; an empty array when the page has fewer tables."""
    return F.coalesce(F.get(tables, i), F.array())


def cell(tables: Column, t: int, r: int, field: str = "text") -> Column:
    return F.get(F.get(tables, t), r)[field]


# ---------------------------------------------------------------- runs

def to_micros(run_at) -> int:
    """An instant given as datetime (naive means UTC) or epoch microseconds."""
    if isinstance(run_at, int):
        return run_at
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=timezone.utc)
    delta = run_at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def resolve_run(pages: DataFrame, run_at=None) -> int:
    """The fetch run to read, as epoch microseconds: ``run_at`` or the latest ``fetched_at``."""
    if run_at is not None:
        return to_micros(run_at)
    latest = pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    if latest is None:
        raise ValueError("no fetched pages")
    return int(latest)


def run_instant(run_us: int) -> Column:
    return F.timestamp_micros(F.lit(run_us))


def run_local_time(run_us: int) -> Column:
    """The run's instant as Warsaw wall time, the warehouse's load stamp."""
    return instant_to_local(run_instant(run_us))


def fetch_runs(pages: DataFrame) -> list[int]:
    """All fetch runs in time order (one value per run, so the list is short)."""
    rows = pages.select(F.unix_micros("fetched_at").alias("us")).distinct().orderBy("us").collect()
    return [int(r.us) for r in rows]


# ---------------------------------------------------------------- page sets

def first_copies(pages: DataFrame) -> DataFrame:
    """Pages without repeated copies: among rows equal in url and fetched_at the smallest page_id stays.

    Only the narrow (page_id, url, fetched_at) columns are shuffled to find the
    repeats; the pages themselves are filtered by an anti join that is
    broadcast when the counted list of repeats is small (the usual case), so
    the page text is not shuffled; otherwise it is a shuffle join."""
    copies = Window.partitionBy("url", "fetched_at").orderBy("page_id")
    repeats = (pages.select("page_id", "url", "fetched_at")
               .withColumn("_copy", F.row_number().over(copies))
               .filter(F.col("_copy") > 1).select("page_id"))
    return pages.join(small_side(repeats), "page_id", "left_anti")


def run_pages(pages: DataFrame, run_us: int | None, kinds: list[str], links: bool = True,
              extra: dict[str, Column] | None = None) -> DataFrame:
    """Status-200 pages of one run (``None``: of every run) and the given kinds, parsed, one per URL.

    A page stored twice in the run counts once (the smaller page_id is kept)."""
    of_run = pages if run_us is None else pages.filter(F.col("fetched_at") == run_instant(run_us))
    selected = first_copies(
        of_run.filter(F.col("status") == 200)
        .withColumn("kind", page_kind("url"))
        .filter(F.col("kind").isin(kinds))
    )
    cols = [F.col("page_id"), F.col("url"), F.col("fetched_at"), F.col("kind"),
            try_cast(url_param("url", "player"), "bigint").alias("player_id"),
            parse_tables("html", links).alias("tables")]
    cols += [v.alias(k) for k, v in (extra or {}).items()]
    return selected.select(*cols)


def page_table_rows(pages: DataFrame) -> DataFrame:
    """Every row of every data table of every fetched page, whatever its status; repeated copies once."""
    return (
        first_copies(pages).select("page_id", F.posexplode(parse_tables("html")).alias("table_index", "rows"))
        .select("page_id", "table_index", F.posexplode("rows").alias("row_index", "row"))
        .select(
            "page_id",
            F.col("table_index").cast("int"),
            F.col("row_index").cast("int"),
            F.col("row.text").alias("row_text"),
            F.col("row.href").alias("first_href"),
            F.col("row.src").alias("first_img_src"),
        )
    )


PAGED_KINDS = {"opponents": ("killstats", "playerkills_page"), "history": ("playerhistory", "page")}


def table_row_count(html: Column | str, i: int = 0) -> Column:
    """Number of rows of data table ``i`` (0 when absent), counted without parsing their text."""
    inner = F.get(F.regexp_extract_all(col_of(html), F.lit(DATA_TABLE), 1), i)
    return F.when(inner.isNull(), F.lit(0)).otherwise(F.size(F.regexp_extract_all(inner, F.lit(TABLE_ROW), 1)))


def _paged_base(pages: DataFrame, run_us: int | None) -> DataFrame:
    """Status-200 pages of the paged kinds, one copy per URL and run, with player, kind and page number."""
    base = pages if run_us is None else pages.filter(F.col("fetched_at") == run_instant(run_us))
    base = base.filter(F.col("status") == 200).withColumn("_kind", page_kind("url"))
    page_no = F.coalesce(*[F.when(F.col("_kind") == k, try_cast(url_param("url", p), "int"))
                           for k, (_, p) in PAGED_KINDS.items()])
    kind_name = F.coalesce(*[F.when(F.col("_kind") == k, F.lit(n)) for k, (n, _) in PAGED_KINDS.items()])
    return first_copies(base.filter(F.col("_kind").isin(list(PAGED_KINDS)))).select(
        "page_id", "fetched_at", "html",
        try_cast(url_param("url", "player"), "bigint").alias("player_id"),
        kind_name.alias("kind"),
        page_no.alias("page"),
    )


def paged_info(pages: DataFrame, run_us: int | None = None, kind: str | None = None) -> DataFrame:
    """One narrow row per paged page: ids, kind, page number and the row count of data table 0."""
    base = _paged_base(pages, run_us)
    if kind is not None:
        base = base.filter(F.col("kind") == kind)
    return base.select("page_id", "player_id", "kind", "fetched_at", "page",
                       table_row_count("html", 0).alias("table0_rows"))


def keep_contiguous(info: DataFrame) -> DataFrame:
    """Pages 1, 2, ... per player, kind and run up to the first missing or empty page.

    A page counts when its first data table has a data row. Among good pages
    ordered by number, page n is kept exactly when it is the n-th distinct
    number, i.e. when no number below it is missing or bad. The window runs
    over the narrow page rows of :func:`paged_info`, one row per page."""
    keys = ["player_id", "kind", "fetched_at"]
    good = info.filter((F.col("table0_rows") >= 2) & (F.col("page") >= 1) & F.col("player_id").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("page"))
    return good.withColumn("_rank", rank).filter(F.col("page") == F.col("_rank")).drop("_rank")


def contiguous_pages(pages: DataFrame) -> DataFrame:
    """For every run, the killstats and playerhistory pages a sequential reader would have read."""
    kept = keep_contiguous(paged_info(pages))
    return kept.select("page_id", "player_id", "kind", F.col("page").cast("int"), "fetched_at")


def kept_paged_pages(pages: DataFrame, run_us: int | None, kind: str,
                     links: bool = True) -> tuple[DataFrame, DataFrame]:
    """The kept pages of one paged kind in a run (``None``: in every run): (narrow page rows, parsed pages).

    Contiguity is decided on the narrow rows; only kept pages are parsed, once.
    The parsed pages carry page_id, player_id, page, fetched_at and ``tables``."""
    shared_dir(pages.sparkSession)
    # The narrow kept rows are used several times: checkpoint them once instead of rescanning pages.
    kept = keep_contiguous(paged_info(pages, run_us, kind)).checkpoint(eager=True)
    ids = kept.select("page_id")
    parsed = (_paged_base(pages, run_us).filter(F.col("kind") == kind)
              .join(small_side(ids), "page_id", "left_semi")
              .select("page_id", "player_id", "page", "fetched_at", parse_tables("html", links).alias("tables")))
    return kept, parsed


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per run and page kind: pages stored, failed fetches, pages without data table, repeats."""
    per_page = pages.select(
        "page_id", "url", "fetched_at", "status",
        page_kind("url").alias("kind"),
        ((F.col("status") == 200) & ~F.col("html").rlike(DATA_TABLE_TAG)).alias("no_table"),
    )
    copies = Window.partitionBy("url", "fetched_at").orderBy("page_id")
    return (
        per_page.withColumn("_copy", F.row_number().over(copies))
        .groupBy("fetched_at", "kind")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.when(F.col("status") != 200, 1).otherwise(0)).cast("bigint").alias("failed"),
            F.sum(F.when(F.col("no_table"), 1).otherwise(0)).cast("bigint").alias("without_table"),
            F.sum(F.when(F.col("_copy") > 1, 1).otherwise(0)).cast("bigint").alias("repeats"),
        )
    )


def load_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_pages")
