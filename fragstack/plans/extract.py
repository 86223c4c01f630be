"""Raw text tables of one fetch run, taken from the parsed pages.

Each job reads the pages of one run (``run_us``, epoch microseconds), keeps
status-200 pages once per URL and picks rows of given data tables by position,
as the site lays them out. Values stay text here; :mod:`fragstack.plans.clean`
types them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.functions import text as T
from fragstack.functions.text import try_cast
from fragstack.plans import pages as P
from fragstack.sources.tables import small_side

PROFILE_FIELDS = {
    # Raw profile fields as (data table, row).
    "player_name": (0, 1), "steam_id": (0, 3),
    "experience": (1, 2), "rank": (1, 3), "frags_per_minute": (1, 4),
    "headshots": (1, 9), "frags": (1, 10), "deaths": (1, 11),
}

DEFAULT_BASE_URL = "https://stats.example.test/"
FOCUS_PLAYER = 4817


def _rows_from(df: DataFrame, table: int, first_row: int, *keep: str) -> DataFrame:
    """One output row per row of data table ``table`` from ``first_row`` on."""
    exploded = df.select(*keep, F.posexplode(P.table_rows(F.col("tables"), table)).alias("row_index", "row"))
    return exploded.filter(F.col("row_index") >= first_row).withColumn("row_index", F.col("row_index").cast("int"))


def profile_rows(pages: DataFrame, run_us: int) -> DataFrame:
    """Raw profile text of every player whose profile page (two data tables or more) was read."""
    p = P.run_pages(pages, run_us, ["profile"], links=False).filter(F.size("tables") >= 2)
    t = F.col("tables")
    return p.select("player_id", *[P.cell(t, ti, ri).alias(name) for name, (ti, ri) in PROFILE_FIELDS.items()])


def side_counts(pages: DataFrame, run_us: int) -> DataFrame:
    """Raw CT and T team-join texts by position in the team table."""
    p = P.run_pages(pages, run_us, ["actions"], links=False)
    n = F.size("tables")
    team = F.when(n == 1, F.get("tables", 0)).when(n >= 2, F.get("tables", 1))
    return p.select(
        "player_id",
        F.get(team, 1)["text"].alias("CT_side_peaks"),
        F.get(team, 2)["text"].alias("T_side_peaks"),
    )


def action_rows(pages: DataFrame, run_us: int) -> DataFrame:
    p = P.run_pages(pages, run_us, ["actions"], links=False).filter(F.size("tables") >= 2)
    return _rows_from(p, 0, 2, "player_id").select("player_id", "row_index", F.col("row.text").alias("action"))


def weapon_name_from_image(src: Column) -> Column:
    """Image file name less its last four characters (the extension)."""
    base = F.substring_index(src, "/", -1)
    return F.left(base, F.length(base) - 4)


def weapon_rows(pages: DataFrame, run_us: int) -> DataFrame:
    p = P.run_pages(pages, run_us, ["weapons"])
    return _rows_from(p, 0, 1, "player_id").select(
        "player_id", "row_index",
        weapon_name_from_image(F.col("row.src")).alias("weapon_name"),
        F.col("row.text").alias("value"),
    )


def weapon_rows_by_run(pages: DataFrame) -> DataFrame:
    """Weapon rows of every run with ``fetched_at`` and both names: the picture's, and the displayed one in lower
    case without outer white space. An empty name is NULL."""
    rows = _rows_from(P.run_pages(pages, None, ["weapons"]), 0, 1, "fetched_at", "player_id")
    named = lambda name: F.when(name != "", name)
    return rows.select(
        "fetched_at", "player_id", "row_index",
        named(weapon_name_from_image(F.col("row.src"))).alias("weapon_name"),
        named(F.lower(T.strip(T.line(F.col("row.text"), 2)))).alias("displayed_name"),
        F.col("row.text").alias("value"))


def weapon_names_shown(pages: DataFrame) -> DataFrame:
    """Picture name, displayed name and fetch time of the weapons in every run's pages.

    Rows that lack one of the names are left out."""
    return weapon_rows_by_run(pages).select("weapon_name", "displayed_name", "fetched_at").dropna()


def opponent_rows(pages: DataFrame, run_us: int) -> DataFrame:
    _, parsed = P.kept_paged_pages(pages, run_us, "killstats")
    rows = _rows_from(parsed, 0, 1, "player_id", "page")
    return rows.select(
        "player_id", F.col("page").cast("int"), "row_index",
        try_cast(F.substring_index(F.col("row.href"), "=", -1), "bigint").alias("killed_player_id"),
        F.col("row.text").alias("value"),
    )


def session_rows(pages: DataFrame, run_us: int) -> DataFrame:
    p = P.run_pages(pages, run_us, ["sessions"], links=False)
    return _rows_from(p, 0, 1, "player_id").select("player_id", "row_index", F.col("row.text").alias("value"))


def event_rows(pages: DataFrame, run_us: int) -> DataFrame:
    """Event-history rows; ``event_index`` counts a player's rows across its pages in page order."""
    return event_rows_by_run(pages, run_us).drop("fetched_at")


def event_rows_by_run(pages: DataFrame, run_us: int | None = None) -> DataFrame:
    """Event-history rows of every run (or of ``run_us``) with its ``fetched_at``.

    Offsets come from a running sum over the narrow page rows (one row per
    page), not over events, so the per-player window stays small."""
    kept, parsed = P.kept_paged_pages(pages, run_us, "playerhistory", links=False)
    by_page = (Window.partitionBy("player_id", "fetched_at").orderBy("page")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = kept.select("page_id", F.coalesce(F.sum(F.col("table0_rows") - 1).over(by_page),
                                                F.lit(0)).alias("_offset"))
    rows = _rows_from(parsed, 0, 1, "page_id", "player_id", "fetched_at")
    return rows.join(small_side(offsets), "page_id").select(
        "fetched_at", "player_id",
        (F.col("_offset") + F.col("row_index")).cast("bigint").alias("event_index"),
        F.col("row.text").alias("value"),
    )


# ---------------------------------------------------------------- players of a run

def _is_absolute(href: Column) -> Column:
    return href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")


def top_player_links(pages: DataFrame, run_us: int, base_url: str = DEFAULT_BASE_URL,
                     page_numbers=(1, 2)) -> DataFrame:
    """Profile links in data table 0 of the ranking pages, in page then document order.

    The ranking pages of a run are a fixed handful (``page_numbers``), so the
    final numbering runs over a small input."""
    page_no = try_cast(P.url_param("url", "page"), "int")
    ranking = P.run_pages(pages, run_us, ["ranking"], links=False,
                          extra={"page": page_no, "html": F.col("html")})
    ranking = ranking.filter(F.col("page").isin(list(page_numbers)))
    table0 = F.get(F.regexp_extract_all("html", F.lit(P.DATA_TABLE), 1), 0)
    hrefs = F.transform(F.regexp_extract_all(F.coalesce(table0, F.lit("")), F.lit(P.LINK_TAG), 0),
                        lambda tag: P.attribute(tag, "href"))
    links = ranking.select("page", F.posexplode(hrefs).alias("pos", "href"))
    links = links.filter(F.col("href").contains("playerinfo&player"))
    order = Window.orderBy("page", "pos")
    return links.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("position"),
        F.when(_is_absolute(F.col("href")), F.col("href"))
        .otherwise(F.concat(F.lit(base_url), F.col("href"))).alias("link"),
    )


def player_roster(links: DataFrame, focus: int = FOCUS_PLAYER) -> DataFrame:
    """Ids of the ranking links in link order, plus the focus player exactly once."""
    ids = links.select("position", try_cast(F.substring_index("link", "=", -1), "bigint").alias("player_id"))
    ids = ids.filter(F.col("player_id").isNotNull())
    others = ids.filter(F.col("player_id") != focus).withColumn("is_focus", F.lit(False))
    focus_row = ids.agg(
        F.coalesce(F.min(F.when(F.col("player_id") == focus, F.col("position"))),
                   F.max("position") + 1, F.lit(0)).alias("position")
    ).select("position", F.lit(focus).cast("bigint").alias("player_id"), F.lit(True).alias("is_focus"))
    return others.unionByName(focus_row).orderBy("position").select("player_id", "is_focus")


def page_checks(pages: DataFrame, run_us: int) -> DataFrame:
    """Per player of a run: whether the profile was fetched with status 200 and the other pages at all.

    A failed fetch of the others counts as a page without rows."""
    kind = P.page_kind("url")
    ok = F.col("status") == 200
    killstats_page = try_cast(P.url_param("url", "playerkills_page"), "int")
    run = pages.filter(F.col("fetched_at") == P.run_instant(run_us)).select(
        try_cast(P.url_param("url", "player"), "bigint").alias("player_id"),
        (ok & (kind == "profile")).alias("profile_ok"),
        (kind == "actions").alias("actions_ok"),
        (kind == "weapons").alias("weapons_ok"),
        ((kind == "opponents") & (killstats_page == 1)).alias("opponents_ok"),
    ).filter(F.col("player_id").isNotNull())
    return run.groupBy("player_id").agg(*[F.max(c).alias(c) for c in
                                          ("profile_ok", "actions_ok", "weapons_ok", "opponents_ok")])
