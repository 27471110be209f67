"""Wall-clock text and instants.

Parsing puts the zone or offset into the text and the pattern, so results do not
depend on the session time zone. In a zone with daylight saving, a wall time in
the repeated autumn hour resolves to the earlier instant, and one inside the
skipped spring hour moves forward by the gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WALL_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
WALL_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PRODUCER_OFFSET = "+02:00"
PRODUCER_ZONE = "Europe/Helsinki"


def is_wall_time_text(text: Column) -> Column:
    """True when text has exactly the form yyyy-MM-dd HH:mm:ss (ASCII digits)."""
    return text.rlike(WALL_TIME_REGEX)


def wall_time_at_offset(text: Column, offset: str = PRODUCER_OFFSET) -> Column:
    """Instant of a wall-clock text read at a fixed UTC offset; null if not a real time."""
    return F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(WALL_TIME_PATTERN + "XXX"))


def wall_time_in_zone(text: Column, zone: str = PRODUCER_ZONE) -> Column:
    """Instant of a wall-clock text read in a named time zone; null if not a real time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(WALL_TIME_PATTERN + " VV"))


def require_utc(spark: SparkSession) -> None:
    """Dates, hours and wall-time rendering are defined in UTC; refuse another session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(f"session time zone must be UTC, not {zone!r}")


def wall_time_text(instant: Column, zone: str = PRODUCER_ZONE) -> Column:
    """Render an instant as wall-clock text in ``zone``, without offset (UTC session)."""
    return F.date_format(F.from_utc_timestamp(instant, zone), WALL_TIME_PATTERN)


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse an instant parameter; naive text or datetimes are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    instant = to_utc(value)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))
