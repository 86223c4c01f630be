"""Time-zone handling.

The site shows server (Moscow) wall time, the warehouse keeps Warsaw wall time
without a zone, and fetch runs are stamped with instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragstack.functions.text import col_of, required, strip

SERVER_ZONE = "Europe/Moscow"
LOCAL_ZONE = "Europe/Warsaw"


def instant_to_local(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant (timestamp) as zoneless wall time in ``zone``."""
    return F.convert_timezone(
        F.current_timezone(), F.lit(zone), col_of(ts).cast("timestamp_ntz")
    )


def server_text_to_local(text: Column | str, row: Column,
                         source_zone: str = SERVER_ZONE, zone: str = LOCAL_ZONE) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` server wall time and express it as ``zone`` wall time.

    Unreadable times fail the job."""
    # Straight to a zoneless time: hours that the session's zone skips exist on the server.
    value = strip(text)
    parsed = F.when(value.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), value.try_cast("timestamp_ntz"))
    checked = required(parsed, "event time", row)
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), checked)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


_EPOCH = "1970-01-01 00:00:00"


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of a zoneless wall time since 1970-01-01 00:00, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_of(ts))


def wall_time(micros: Column | str) -> Column:
    """Inverse of :func:`wall_micros`."""
    return F.timestamp_add("MICROSECOND", col_of(micros), F.lit(_EPOCH).cast("timestamp_ntz"))
