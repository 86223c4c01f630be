"""Page parsing against Python's html.parser, and extraction on made-up pages."""

from datetime import datetime
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fragstack.plans import clean as C
from fragstack.plans import extract as X
from fragstack.plans import history as H
from fragstack.plans import pages as P


class TableRows(HTMLParser):
    """Rows of data tables: (table index, row index, text, first href, first img src)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.table, self.in_table, self.row = [], -1, False, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and "data-table" in (a.get("class") or "").split():
            self.table += 1
            self.in_table, self.r = True, -1
        elif self.in_table and tag == "tr":
            self.r += 1
            self.row = {"text": [], "href": None, "src": None}
        elif self.row is not None and tag == "a" and self.row["href"] is None:
            self.row["href"] = a.get("href")
        elif self.row is not None and tag == "img" and self.row["src"] is None:
            self.row["src"] = a.get("src")

    def handle_endtag(self, tag):
        if tag == "tr" and self.row is not None:
            self.rows.append((self.table, self.r, "".join(self.row["text"]).strip(), self.row["href"],
                              self.row["src"]))
            self.row = None
        elif tag == "table" and self.in_table:
            self.in_table = False

    def handle_data(self, data):
        if self.row is not None:
            self.row["text"].append(data)


def parse(html):
    p = TableRows()
    p.feed(html)
    return p.rows


def test_page_rows_match_html_parser(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/site_pages.parquet")
    firsts = P.first_copies(pages).select("page_id", "html").toPandas()
    want = sorted((pid, *row) for pid, html in firsts.itertuples(index=False) for row in parse(html))
    got = sorted(tuple(r) for r in P.page_table_rows(pages).collect())
    assert got == want


# Made-up pages for the test: odd markup, entities, a repeated copy, a failed fetch.
RUN = datetime(2025, 1, 1, 4, 0)
PROFILE = """<html><body><TABLE class='data-table wide'><tr><td>Name</td></tr>
<tr><td> Ann &amp; Bo&#8217;s [clan]&nbsp;</td></tr><tr><td>Steam ID</td></tr><tr><td>Steam: STEAM_0:1:5</td></tr></TABLE>
<table class="data-table"><tr><td>Statistics</td></tr><tr><td>Since</td><td>2019</td></tr>
<tr>\n<td>Points:</td>\n<td>1,550,917</td>\n</tr><tr>\n<td>Rank:</td>\n<td>25</td>\n</tr>
<tr>\t<td>Kills per Minute:</td>\t<td>0.39</td>\t</tr><tr><td>x</td></tr><tr><td>x</td></tr><tr><td>x</td></tr>
<tr><td>x</td></tr><tr>\t<td>Headshots:</td>\t<td>60,555 (6,728*)</td>\t</tr>
<tr>\t<td>Kills:</td>\t<td>55,352 (6,150*)</td>\t</tr><tr>\t<td>Deaths:</td>\t<td>13,221 (1,469*)</td>\t</tr></table>
</body></html>"""
TEAMS = """<table class="data-table"><tr><td></td><td>Team</td></tr><tr>\n<td>1</td>\n<td>T</td>\n<td>1,089</td>\n</tr></table>"""
WEAPONS = """<table class="data-table"><tr><td>Rank</td></tr>
<tr>\n<td>1</td>\n<td><img src="/img/weapons/m4a1.png" alt=""></td>\n<td>M4A1</td>\n<td>1,889</td>\n<td>2%</td>\n<td>1.2</td>\n<td>711</td>\n</tr>
<tr>\n<td>2</td>\n<td></td>\n<td>?</td>\n<td>3</td>\n<td>2%</td>\n<td>1.2</td>\n<td>1</td>\n</tr></table>"""


def made_up_pages(spark):
    base = "https://stats.example.test/stats.php?mode=playerinfo&type=ajax"
    rows = [
        (1, f"{base}&tab=general_aliases&player=7", PROFILE, 200, RUN),
        (2, f"{base}&tab=general_aliases&player=7", PROFILE, 200, RUN),   # stored twice
        (3, f"{base}&tab=playeractions_teams&player=7", TEAMS, 200, RUN),
        (4, f"{base}&tab=weapons&player=7", WEAPONS, 200, RUN),
        (5, f"{base}&tab=general_aliases&player=8", "<html>error</html>", 500, RUN),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string, status int, fetched_at timestamp")


def test_profile_extraction_and_cleaning(spark):
    pages = made_up_pages(spark)
    run = P.resolve_run(pages)
    raw = X.profile_rows(pages, run).collect()
    assert len(raw) == 1 and raw[0].player_name == "Ann & Bo’s [clan]"
    prof = C.player_profiles(X.profile_rows(pages, run), X.side_counts(pages, run)).first()
    assert (prof.rank, prof.experience, prof.kills, prof.deaths, prof.headshots) == (25, 1550917, 55352, 13221, 60555)
    assert (prof.last_30_days_kills, prof.frags_per_minute, prof.steam_id) == (6150, 0.39, "STEAM_0:1:5")
    # A lone team row is read as CT by position.
    assert (prof.CT_side_peaks, prof.T_side_peaks) == (1089, None)


def test_weapon_rows_without_image_have_no_name(spark):
    pages = made_up_pages(spark)
    rows = C.weapon_counts(X.weapon_rows(pages, P.resolve_run(pages))).orderBy("row_index").collect()
    assert [(r.weapon_name, r.frags, r.headshots) for r in rows] == [("m4a1", 1889, 711), (None, 3, 1)]


def test_audit_counts_repeats_failures_and_missing_tables(spark):
    audit = {r.kind: r for r in P.page_fetch_audit(made_up_pages(spark)).collect()}
    assert (audit["profile"].pages, audit["profile"].failed, audit["profile"].repeats) == (3, 1, 1)
    assert audit["profile"].without_table == 0


def test_malformed_number_fails_the_cleaning(spark):
    bad = PROFILE.replace("1,550,917", "1,55x,917")
    pages = made_up_pages(spark).withColumn("html", F.replace("html", F.lit(PROFILE), F.lit(bad)))
    run = P.resolve_run(pages)
    with pytest.raises(Exception, match="experience"):
        C.player_profiles(X.profile_rows(pages, run), X.side_counts(pages, run)).collect()


def test_contiguous_history_pages_and_event_index_match_python(spark):
    import re

    pages = spark.read.parquet(f"{data_dir('sf0.01')}/site_pages.parquet")
    run = P.resolve_run(pages)
    firsts = P.first_copies(pages.filter("status = 200")).toPandas()
    firsts = firsts[firsts.fetched_at == firsts.fetched_at.max()]
    by_player = {}
    for r in firsts.itertuples(index=False):
        if "mode=playerhistory" not in r.url:
            continue
        player = int(re.search(r"[?&]player=([^&#]*)", r.url).group(1))
        page = int(re.search(r"[?&]page=([^&#]*)", r.url).group(1))
        by_player.setdefault(player, {})[page] = [row for row in parse(r.html) if row[0] == 0]
    want = []
    for player, numbered in by_player.items():
        n, index = 1, 0
        while n in numbered and len(numbered[n]) >= 2:
            for _, _, text, _, _ in numbered[n][1:]:
                index += 1
                want.append((player, index, text))
            n += 1
    got = sorted(tuple(r) for r in X.event_rows(pages, run).collect())
    assert got == sorted(want)


def test_weapon_name_conflicts_span_runs(spark):
    pages = made_up_pages(spark)
    renamed = WEAPONS.replace("<td>M4A1</td>", "<td> Colt&nbsp;</td>")
    swapped = WEAPONS.replace("m4a1.png", "ak47.png").replace("<td>M4A1</td>", "<td>AK</td>")
    later = lambda html, days: pages.withColumn("html", F.replace("html", F.lit(WEAPONS), F.lit(html))) \
        .withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(days)))
    shown = X.weapon_names_shown(pages.unionByName(later(WEAPONS.replace("M4A1", "m4a1 "), 1))
                                 .unionByName(later(renamed, 2)).unionByName(later(swapped, 3)))
    names = spark.createDataFrame([(5, "m4a1")], "weapon_id long, weapon_name string")
    got = {(r.weapon_name, r.displayed_name): r for r in H.weapon_dimension_conflicts(names, shown).collect()}
    assert set(got) == {("m4a1", "m4a1"), ("m4a1", "colt")}
    both = got["m4a1", "m4a1"]
    assert (both.weapon_id, both.runs, (both.last_seen - both.first_seen).days) == (5, 2, 1)
