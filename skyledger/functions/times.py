"""UTC date and time functions for epoch seconds, computed arithmetically to be independent of the session time zone."""

from collections.abc import Collection
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import as_column

HOUR = 3_600
DAY = 24 * HOUR
POLL_INTERVAL = 12 * HOUR
# A gap of more than 1.5 poll intervals between readings indicates a missed poll.
MAX_POLL_GAP = 18 * HOUR

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_time(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH))


def epoch_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch microseconds."""
    # ``timestamp_diff`` converts through the session time zone, which shifts times that fall in a DST gap.
    epoch_seconds = (as_column(timestamp_ntz) - F.expr(_EPOCH)).cast("decimal(18, 6)")
    return (epoch_seconds * 1_000_000).cast("bigint")


def day_number(epoch_seconds: Column | str) -> Column:
    """Return the epoch day (whole UTC days since 1970-01-01)."""
    return F.floor(as_column(epoch_seconds) / DAY).cast("int")


def utc_day(epoch_seconds: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(day_number(epoch_seconds))


def utc_month(epoch_seconds: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(epoch_seconds), "month")


def utc_hour(epoch_seconds: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return (F.pmod(epoch_seconds, DAY) / HOUR).cast("int")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date))


def epoch_to_day_sql(column: str) -> str:
    """Build SQL that converts epoch seconds to the epoch day used to partition tables."""
    return f"floor({column} / {DAY})"


def date_to_day_sql(column: str) -> str:
    """Build SQL that converts a date or TIMESTAMP_NTZ to an epoch day."""
    return f"unix_date(CAST({column} AS DATE))"


def merge_day_ranges(
    days: Collection[int], max_gaps: int | None = None
) -> list[tuple[int, int]]:
    """Merge days into half-open ``[start, end)`` ranges, splitting at the ``max_gaps`` widest gaps (default: all)."""
    if not days:
        return []
    gaps = [
        (prev_day + 1, next_day)
        for prev_day, next_day in pairwise(sorted(days))
        if next_day > prev_day + 1
    ]
    widest_gaps = nlargest(
        len(gaps) if max_gaps is None else max_gaps,
        gaps,
        key=lambda gap: gap[1] - gap[0],
    )
    bounds = [
        min(days),
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max(days) + 1,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def day_range_filter(days: Collection[int], max_gaps: int = 8) -> Column:
    """Build a ``dt`` filter covering these epoch days and the days between them, except the ``max_gaps`` widest gaps.

    Uses a few simple range predicates so the Parquet scan can skip entire row groups.
    """
    predicates = [
        f"dt >= {start * DAY} AND dt < {end * DAY}"
        for start, end in merge_day_ranges(days, max_gaps)
    ]
    return F.expr(" OR ".join(predicates) or "false")
