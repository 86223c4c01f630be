"""Raw and typed rows of small invented pages, with the values written out."""

from datetime import datetime

import pytest
from fragstack.plans import clean as C
from fragstack.plans import extract as X
from fragstack.plans import pages as P

RUN = datetime(2025, 1, 1, 12)
SITE = "https://stats.example.test/stats.php?mode="


def table(*rows):
    return '<table class="data-table">' + "".join(f"<tr><td>{r}</td></tr>" for r in rows) + "</table>"


@pytest.fixture(scope="module")
def site(spark):
    link = '<a href="stats.php?mode=playerinfo&amp;player={}">x</a>'
    away = '<a href="https://other.test/?mode=playerinfo&amp;player=9">x</a>'
    kills = ["1\nRival &amp; Co\n1,200\nx\nx\n30\nx\nx\nx\n400", "2\nNobody\n5\nx\nx\n6\nx\nx\nx\n2"]
    pages = [("players&page=2", table("head", link.format(8))), ("players&page=1", table("head", link.format(7), away, '<a href="news">n</a>')),
             ("playerinfo&tab=playeractions_teams&player=7",
              table("title", "head", "1\nDouble Kill (2 фрага)\n1,024", "2\nHeadshot\n7", "3\n Planted \n3") + table("head", "CT\nx\n5", "T\nx\n6")),
             ("playerinfo&tab=killstats&player=7&playerkills_page=1", table("head", f'<a href="?player=8">r</a>{kills[0][1:]}', kills[1])),
             ("playersessions&player=7", table("head", "2025-01-01\n-20\n1,500\nTime 1d 2:30:30h\n40\n20\nx\n10"))]
    return spark.createDataFrame([(i, SITE + url, html, 200, RUN) for i, (url, html) in enumerate(pages)],
                                 "page_id long, url string, html string, status int, fetched_at timestamp"), P.to_micros(RUN)


def test_links_come_in_page_order(site):
    got = [(r.position, r.link) for r in X.top_player_links(*site).orderBy("position").collect()]
    assert got == [(0, SITE + "playerinfo&player=7"), (1, "https://other.test/?mode=playerinfo&player=9"), (2, SITE + "playerinfo&player=8")]


def test_actions_and_sides(site):
    got = sorted((r.player_id, r.action_name, r.value) for r in C.action_counts(X.action_rows(*site)).collect())
    assert got == [(7, "Double Kill - 2 kills", 1024), (7, "Planted", 3)]
    assert [tuple(r) for r in X.side_counts(*site).collect()] == [(7, "CT\nx\n5", "T\nx\n6")]


def test_daily_sessions(site):
    r = C.daily_sessions(X.session_rows(*site)).first()
    assert (r.player_id, str(r.date), r.experience_change, r.experience, r.kills, r.deaths, r.headshots, r.time_played_in_minutes) == \
        (7, "2025-01-01", -20, 1500, 40, 20, 10, 150)
