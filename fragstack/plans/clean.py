"""Typed tables from the raw text rows.

Values sit at fixed line and token positions of a row's text. Numbers carry
thousands commas. A required value that is missing or malformed fails the job
and names the row; the lenient variants return NULL instead, for checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.functions import text as T
from fragstack.functions.time import server_text_to_local
from fragstack.sources.tables import small_side

# Action labels that cleaning drops (exact matches).
DROPPED_ACTIONS = ["Touch a Hostage", "Rescue a Hostage", "Headshot", "Domination"]

# Site labels of multi-kill actions and the warehouse names they get.
MULTI_KILL_LABELS = {
    "Double Kill (2 фрага)": "Double Kill - 2 kills",
    "Triple Kill (3 фрага)": "Triple Kill - 3 kills",
    "Domination (4 фрага)": "Domination - 4 kills",
    "Rampage (5 фрагов)": "Rampage - 5 kills",
    "Mega Kill (6 фрагов)": "Mega Kill - 6 kills",
    "Ownage (7 фрагов)": "Ownage - 7 kills",
    "Ultra Kill (8 фрагов)": "Ultra Kill - 8 kills",
    "Killing Spree (9 фрагов)": "Killing Spree - 9 kills",
    "Monster Kill (10 фрагов)": "Monster Kill - 10 kills",
    "Unstoppable (11 фрагов)": "Unstoppable - 11 kills",
    "God Like (12+ фрагов)": "God Like - 12+ kills",
}

# Event names that are noise in the history.
DROPPED_EVENTS = ["Team Bonus", "Action"]


def _label(*parts) -> Column:
    return F.concat_ws(" ", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _reader(strict: bool, row: Column):
    if strict:
        return lambda c, what: T.number(c, what, row)
    return lambda c, what: T.try_number(c)


def _recent(field: Column) -> Column:
    """The 30-day part: second token less its first and last two characters, e.g. '(1,234*)'."""
    t = T.tok(field, 1)
    return F.substring(t, 2, F.length(t) - 3)


def player_profiles(profiles: DataFrame, sides: DataFrame | None, strict: bool = True) -> DataFrame:
    """Typed profile values with all-time and 30-day splits and team-join counts.

    Without ``sides``, ``profiles`` holds the raw team-join texts as well."""
    row = _label("player", F.col("player_id"))
    num = _reader(strict, row)
    df = profiles if sides is None else profiles.join(sides, "player_id", "left")
    fpm = T.try_double(T.last_field("frags_per_minute"))
    if strict:
        fpm = T.required(fpm, "frags_per_minute", row)
    out = [
        F.col("player_id"),
        T.strip("player_name").alias("player_name"),
        T.tok("steam_id", -1).alias("steam_id"),
        num(T.line("rank", -1), "rank").alias("rank"),
        num(T.line("experience", -1), "experience").alias("experience"),
    ]
    totals, recents = [], []
    for raw, name in (("frags", "kills"), ("deaths", "deaths"), ("headshots", "headshots")):
        f = T.last_field(raw)
        totals.append(num(T.tok(f, 0), name).alias(name))
        recents.append(num(_recent(f), f"last_30_days_{name}").alias(f"last_30_days_{name}"))
    sides_out = []
    for side in ("CT_side_peaks", "T_side_peaks"):
        second = T.line(side, 2)
        sides_out.append(F.when(second.isNotNull(), num(second, side)).alias(side))
    typed = df.select(*out, totals[0], totals[1], totals[2], fpm.alias("frags_per_minute"),
                      recents[0], recents[1], recents[2], *sides_out,
                      *[T.line(s, 2).alias(f"_{s}_line") for s in ("CT_side_peaks", "T_side_peaks")])
    if not strict:
        typed = typed.withColumn("clean_ok", _profile_is_clean())
    return typed.drop("_CT_side_peaks_line", "_T_side_peaks_line")


REQUIRED_PROFILE = ["rank", "experience", "kills", "deaths", "headshots", "frags_per_minute",
                    "last_30_days_kills", "last_30_days_deaths", "last_30_days_headshots"]


def _profile_is_clean() -> Column:
    """Every required value and every present side count was read."""
    ok = F.lit(True)
    for c in REQUIRED_PROFILE:
        ok = ok & F.col(c).isNotNull()
    for side in ("CT_side_peaks", "T_side_peaks"):
        ok = ok & (F.col(f"_{side}_line").isNull() | F.col(side).isNotNull())
    return ok


def action_counts(actions: DataFrame) -> DataFrame:
    """Typed action counts without dropped labels, multi-kill labels translated."""
    name = T.strip(T.line("action", 1))
    kept = actions.withColumn("action_name", name).filter(
        F.col("action_name").isNull() | ~F.col("action_name").isin(DROPPED_ACTIONS))
    labels = F.create_map(*[x for k, v in MULTI_KILL_LABELS.items() for x in (F.lit(k), F.lit(v))])
    row = _label("player", F.col("player_id"), "action row", F.col("row_index"))
    return kept.select(
        "player_id", "row_index",
        F.coalesce(F.try_element_at(labels, F.col("action_name")), F.col("action_name")).alias("action_name"),
        T.number(T.line("action", 2), "action value", row).alias("value"),
    )


def action_lookup_name(name: Column | str) -> Column:
    """The base action name: text before the first '-', outer white space removed."""
    return T.strip(F.substring_index(T.col_of(name), "-", 1))


def encode_actions(actions: DataFrame, action_kinds: DataFrame) -> DataFrame:
    kinds = action_kinds.select(F.col("action").alias("_lookup"), "action_id")
    return (
        actions.withColumn("_lookup", action_lookup_name("action_name"))
        .join(small_side(kinds), "_lookup", "left")
        .select("player_id", "row_index", "action_id", "value")
    )


def weapon_counts(weapons: DataFrame, *keep: str) -> DataFrame:
    """Typed weapon rows; the columns ``keep`` of ``weapons`` come along."""
    row = _label("player", F.col("player_id"), "weapon row", F.col("row_index"))
    return weapons.select(
        *keep, "player_id", "row_index", "weapon_name",
        T.number(T.line("value", 3), "weapon frags", row).alias("frags"),
        T.number(T.line("value", 6), "weapon headshots", row).alias("headshots"),
    )


def opponent_counts(opponents: DataFrame) -> DataFrame:
    row = _label("player", F.col("player_id"), "page", F.col("page"), "opponent row", F.col("row_index"))
    return opponents.select(
        "player_id", "killed_player_id",
        T.number(T.line("value", 2), "kills", row).alias("kills"),
        T.number(T.line("value", 5), "deaths", row).alias("deaths"),
        T.number(T.line("value", 9), "headshots", row).alias("headshots"),
    ).distinct()


def minutes_played(duration: Column, row: Column) -> Column:
    """Minutes of an ``[Nd ]H:MM:SSh`` duration, whole days ignored, halves to even."""
    t = T.tok(T.line(duration, 3), -1)
    hms = F.left(t, F.length(t) - 1)
    pattern = "^([0-9]+):([0-9]{1,2}):([0-9]{1,2})$"
    seconds = (F.regexp_extract(hms, pattern, 1).cast("bigint") * 3600
               + F.regexp_extract(hms, pattern, 2).cast("bigint") * 60
               + F.regexp_extract(hms, pattern, 3).cast("bigint"))
    value = F.when(hms.rlike(pattern), F.bround(F.pmod(seconds, F.lit(86400)) / 60.0, 0).cast("bigint"))
    return T.required(value, "time played", row)


def daily_sessions(sessions: DataFrame) -> DataFrame:
    row = _label("player", F.col("player_id"), "session row", F.col("row_index"))
    v = F.col("value")
    day = T.required(F.try_to_date(T.strip(T.line(v, 0)), "yyyy-MM-dd"), "date", row)
    return sessions.select(
        "player_id",
        day.alias("date"),
        T.number(T.line(v, 1), "experience change", row).alias("experience_change"),
        T.number(T.line(v, 2), "experience", row).alias("experience"),
        T.number(T.line(v, 4), "kills", row).alias("kills"),
        T.number(T.line(v, 5), "deaths", row).alias("deaths"),
        T.number(T.line(v, 7), "headshots", row).alias("headshots"),
        minutes_played(v, row).alias("time_played_in_minutes"),
    )


def events(rows: DataFrame, *keep: str) -> DataFrame:
    """Typed history rows: Warsaw time, event name and description without dots; noise removed.

    The columns ``keep`` of ``rows`` come along."""
    row = _label("player", F.col("player_id"), "event", F.col("event_index"))
    v = F.col("value")
    typed = rows.select(
        *keep, "player_id", "event_index",
        server_text_to_local(T.line(v, 0), row).alias("event_timestamp"),
        T.strip(T.line(v, 1)).alias("event"),
        F.replace(T.strip(T.line(v, 2)), F.lit("."), F.lit("")).alias("description"),
    )
    return typed.filter(F.col("event").isNull() | ~F.col("event").isin(DROPPED_EVENTS))
