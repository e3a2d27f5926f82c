"""Streaming detection of weather events, which late or corrected readings can extend, merge or retract.

Any past reading may be needed again, so state is kept in tables partitioned by day instead of the state
store. A micro-batch shuffles only the stored rows near its own positions and times, and rewrites only the
day partitions in which an event changes.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.quality import has_key, in_range, has_rain
from skyledger.functions.times import DAY, MAX_POLL_GAP, day_number, epoch_to_day_sql
from skyledger.operators.series import apply_time_range_window
from skyledger.operators.sieve import KeyPrefilter
from skyledger.operators.skew import hint_shuffle_join
from skyledger.schema import BIGINT, DOUBLE, KEY, POSITION, struct_of, types_of
from skyledger.session import cached, materialize
from skyledger.sources.folder_table import FolderTable
from skyledger.sources.layouts import TableLayout

WET_KEYS = TableLayout(struct_of(**types_of(KEY)), KEY, epoch_to_day_sql("dt"))
EPISODES = TableLayout(
    struct_of(
        **types_of(POSITION),
        first_dt=BIGINT,
        last_dt=BIGINT,
        wet_readings=BIGINT,
        peak_rain_1h=DOUBLE,
    ),
    [*POSITION, "last_dt"],
    epoch_to_day_sql("last_dt"),
)
PRESSURES = TableLayout(
    struct_of(**types_of(KEY), ingest_seq=BIGINT, pressure=BIGINT),
    KEY,
    epoch_to_day_sql("dt"),
)
PRESSURE_ALERTS = TableLayout(
    struct_of(**types_of(KEY), previous_dt=BIGINT, pressure=BIGINT, fall=BIGINT),
    KEY,
    epoch_to_day_sql("dt"),
)


def _expand_days(
    days: Iterable[int], before_seconds: int = 0, after_seconds: int = 0
) -> set[int]:
    offsets = range(
        -math.ceil(before_seconds / DAY), math.ceil(after_seconds / DAY) + 1
    )
    return {day + offset for day in days for offset in offsets}


def _expand_position_days(
    readings: DataFrame, before_seconds: int = 0, after_seconds: int = 0
) -> DataFrame:
    """Return the distinct (position, ``day`` number) pairs covering the given time range around each reading."""
    offset = F.explode(F.lit(sorted(_expand_days([0], before_seconds, after_seconds))))
    days = readings.withColumn("offset", offset).select(
        *POSITION, (day_number("dt") + F.col("offset")).alias("day")
    )
    return materialize(days.distinct())


def _semi_join_position_days(position_days: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(hint_shuffle_join(position_days), position_days.columns, "left_semi")


def _filter_stored_by_position_days(
    position_days: DataFrame, stored_df: DataFrame, day: Column
) -> DataFrame:
    """Return the stored rows matching ``position_days``. A prefilter drops almost all others before the shuffle."""
    prefilter = KeyPrefilter(position_days, position_days.columns, "day")
    candidates = prefilter.candidates(stored_df.withColumn("day", day))
    return _semi_join_position_days(position_days, candidates).select(
        *stored_df.columns
    )


def _aggregate_episodes(intervals: DataFrame, group_key: Column | str) -> DataFrame:
    episodes = intervals.groupBy(*POSITION, group_key).agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("wet_readings").alias("wet_readings"),
        F.max("peak_rain_1h").alias("peak_rain_1h"),
    )
    return episodes.select(*EPISODES.schema.names)


def extend_episodes(episodes: DataFrame, rain_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge rain readings (one per key) into ``episodes``. Readings flagged ``seen`` are not counted again.

    Readings are pre-aggregated into buckets of ``max_gap`` seconds. Stored episodes are more than ``max_gap``
    apart, so the size of each position's window partition is bounded by the time span it covers.
    """
    readings = rain_df.selectExpr(
        *KEY,
        "dt AS first_dt",
        "dt AS last_dt",
        "IF(seen, 0L, 1L) AS wet_readings",
        "rain_1h AS peak_rain_1h",
    )
    intervals = episodes.unionByName(
        _aggregate_episodes(readings, F.floor(F.col("dt") / max_gap))
    )
    window = Window.partitionBy(*POSITION).orderBy("first_dt")
    max_previous_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals.withColumn(
        "starts", F.col("first_dt") - max_previous_end > max_gap
    )
    return _aggregate_episodes(
        flagged_df.withColumn("episode", F.count_if("starts").over(window)), "episode"
    )


def track_rain_episodes(
    readings: DataFrame,
    episodes: FolderTable,
    wet_keys: FolderTable,
    max_gap: int = MAX_POLL_GAP,
) -> DataStreamWriter:
    """Sessionize each position's rain readings into episodes, split at gaps of more than ``max_gap`` seconds.

    The episodes table records which version of ``wet_keys`` it has counted. A micro-batch replayed after a
    failure between the two writes therefore counts each reading exactly once.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.groupBy(*KEY).agg(F.max("rain_1h").alias("rain_1h"))
        ) as rain_df:
            prefilter = wet_keys.sieve(rain_df)
            if not (days := prefilter.partitions):
                return
            counted_keys = prefilter.candidates(
                wet_keys.read(days, episodes.notes().get("counted_version", 0))
            )
            flagged_df = rain_df.join(
                counted_keys.withColumn("seen", F.lit(True)), KEY, "left"
            )
            wet_keys.append_new(rain_df)
            # Episodes are partitioned by end day, which can be arbitrarily later than a reading merged into them.
            min_day = min(_expand_days(days, before_seconds=max_gap))
            stored_df = episodes.read(
                [day for day in episodes.partitions() if day >= min_day]
            )
            episode_day = F.explode(
                F.sequence(day_number("first_dt"), day_number("last_dt"))
            )
            affected_df = materialize(
                _filter_stored_by_position_days(
                    _expand_position_days(rain_df, max_gap, max_gap),
                    stored_df,
                    episode_day,
                ).distinct()
            )
            episodes.exchange(
                affected_df,
                extend_episodes(affected_df, flagged_df, max_gap),
                {"counted_version": wet_keys.version()},
            )

    return (
        readings.filter(has_key() & has_rain())
        .select(*KEY, "rain_1h")
        .writeStream.foreachBatch(process_batch)
    )


def detect_pressure_drops(
    pressures: DataFrame, min_fall: int, within_seconds: int
) -> DataFrame:
    """Return readings whose pressure is at least ``min_fall`` below the previous reading within ``within_seconds``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_dt": F.lag("dt").over(window),
            "fall": F.lag("pressure").over(window) - F.col("pressure"),
        }

    # A micro-batch spans few days, so time blocks must be short to split a skewed position.
    valid_df = pressures.filter(in_range("pressure"))
    lagged_df = apply_time_range_window(
        valid_df, build_lag_columns, look_back=within_seconds, block_seconds=2 * DAY
    )
    is_sharp_drop = (F.col("dt") - F.col("previous_dt") <= within_seconds) & (
        F.col("fall") >= min_fall
    )
    return lagged_df.filter(is_sharp_drop).select(*PRESSURE_ALERTS.schema.names)


def _get_latest_pressures(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*KEY).agg(
        F.max("ingest_seq").alias("ingest_seq"),
        F.max_by("pressure", "ingest_seq").alias("pressure"),
    )


def track_pressure_falls(
    readings: DataFrame,
    alerts: FolderTable,
    pressures: FolderTable,
    min_fall: int = 8,
    within_seconds: int = MAX_POLL_GAP,
) -> DataStreamWriter:
    """Maintain alerts for sharp pressure drops, recomputing only the positions and days a micro-batch can affect."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = pressures.fold(
            batch_df,
            lambda stored_df, new_df: _get_latest_pressures(
                stored_df.unionByName(new_df)
            ),
        )
        affected_days = _expand_days(days, after_seconds=within_seconds)
        position_days = _expand_position_days(batch_df, after_seconds=within_seconds)
        day = day_number("dt")
        history_df = pressures.read(
            _expand_days(affected_days, before_seconds=within_seconds)
        )
        history_df = _filter_stored_by_position_days(
            _expand_position_days(batch_df, within_seconds, within_seconds),
            history_df,
            day,
        )
        drops_df = detect_pressure_drops(
            history_df, min_fall, within_seconds
        ).withColumn("day", day)
        alerts.exchange(
            _filter_stored_by_position_days(
                position_days, alerts.read(affected_days), day
            ),
            _semi_join_position_days(position_days, drops_df),
        )

    return (
        readings.filter(has_key())
        .select(*PRESSURES.schema.names)
        .writeStream.foreachBatch(process_batch)
    )
