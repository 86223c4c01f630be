"""Typed values of raw rows. All rows are made up for the tests."""

import tempfile
from datetime import date, datetime

from fragstack.plans import clean as C
from fragstack.plans import extract as X
from fragstack.plans import loads as LD

KINDS = "event_type_id long, event string"


def test_action_labels_are_translated_and_encoded(spark):
    raw = [(7, 2, "1\nDouble Kill (2 фрага)\n1,234"), (7, 3, "2\nHeadshot\n9"), (7, 4, "3\n Dance \n5")]
    actions = C.action_counts(spark.createDataFrame(raw, "player_id long, row_index int, action string"))
    assert [tuple(r) for r in actions.orderBy("row_index").collect()] == [
        (7, 2, "Double Kill - 2 kills", 1234), (7, 4, "Dance", 5)]
    kinds = spark.createDataFrame([(3, "Double Kill")], "action_id long, action string")
    encoded = C.encode_actions(actions, kinds).orderBy("row_index").collect()
    assert [(r.action_id, r.value) for r in encoded] == [(3, 1234), (None, 5)]


def test_minutes_round_halves_to_even_and_ignore_days(spark):
    times = {1: ("0:02:30h", 2), 2: ("0:03:30h", 4), 3: ("1d 0:01:00h", 1), 4: ("2:00:29h", 120)}
    raw = [(7, i, f"2025-01-0{i}\n-15\n1,000\n{text}\n7\n3\n2.33\n4") for i, (text, _) in times.items()]
    rows = C.daily_sessions(spark.createDataFrame(raw, "player_id long, row_index int, value string")).orderBy("date").collect()
    assert [r.time_played_in_minutes for r in rows] == [minutes for _, minutes in times.values()]
    first = rows[0]
    assert (first.date, first.experience_change, first.experience) == (date(2025, 1, 1), -15, 1000)
    assert (first.kills, first.deaths, first.headshots) == (7, 3, 4)


def test_repeated_opponent_rows_count_once(spark):
    value = "1\nBo\n1,100\n-\n-\n20\n-\n-\n-\n300"
    raw = spark.createDataFrame([(7, 1, 1, 8, value), (7, 2, 1, 8, value)],
                                "player_id long, page int, row_index int, killed_player_id long, value string")
    assert [tuple(r) for r in C.opponent_counts(raw).collect()] == [(7, 8, 1100, 20, 300)]


def test_events_take_local_time_and_unknown_ones_have_no_type(spark):
    raw = [(7, 1, "  2025-01-02 01:30:00 \nKill\n I killed Bo with ak47.. "), (7, 2, "2025-07-02 01:30:00\nTeam Bonus\nx"),
           (7, 3, "2025-07-02 01:30:00\nChat\nhello")]
    rows = spark.createDataFrame(raw, "player_id long, event_index long, value string")
    events = LD.typed_events(rows, spark.createDataFrame([(5, "Kill")], KINDS), 0).orderBy("event_index").collect()
    assert [(r.event_index, r.event_timestamp, r.event_type_id, r.description) for r in events] == [
        (1, datetime(2025, 1, 1, 23, 30), 5, "I killed Bo with ak47"), (3, datetime(2025, 7, 2, 0, 30), None, "hello")]


def test_roster_holds_the_focus_player_once(spark):
    link = "https://stats.example.test/?mode=playerinfo&player="
    links = lambda *ids: spark.createDataFrame([(i, f"{link}{p}") for i, p in enumerate(ids)], "position long, link string")
    read = lambda df: [tuple(r) for r in X.player_roster(df, 4).collect()]
    assert read(links(9, 4, 2)) == [(9, False), (4, True), (2, False)]
    assert read(links(9, 2)) == [(9, False), (2, False), (4, True)]


def test_sessions_are_corrected_for_thirty_days(spark):
    schema = ("player_id long, date date, collected_experience long, experience long, kills long, deaths long, "
              "headshots long, time_played_in_minutes long, created_at timestamp_ntz")
    table = lambda kills, *days: spark.createDataFrame(
        [(7, day, 0, 0, kills, 0, 0, 0, datetime(2025, 3, 2)) for day in days], schema)
    old, edge, latest, new = date(2025, 1, 29), date(2025, 1, 30), date(2025, 3, 1), date(2025, 3, 2)
    merged = LD.upsert_sessions(table(1, old, edge, latest), table(2, old, edge, new)).collect()
    assert {r.date: r.kills for r in merged} == {old: 1, edge: 2, latest: 1, new: 2}
    assert len(merged) == 4
