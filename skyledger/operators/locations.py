"""Validation and ordering of the locations to poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.operators.series import add_row_numbers
from skyledger.operators.skew import salted_join


def with_poll_order(locations: DataFrame) -> DataFrame:
    """Add ``poll_order``, a 1-based row number ordered by ``place_id``."""
    return add_row_numbers(locations, "place_id", "poll_order")


def check_locations(locations: DataFrame) -> DataFrame:
    """Add ``poll_order`` and a validation ``status``: ``missing``, ``out_of_range``, ``duplicate`` or ``ok``.

    Among locations with the same valid coordinates, the lowest ``place_id`` is ``ok`` and the others
    reference it in ``duplicate_of``.
    """
    is_valid = has_valid_coordinates("lat", "lon")
    first_ids = (
        locations.filter(is_valid)
        .groupBy("lat", "lon")
        .agg(F.min("place_id").alias("first_id"))
    )
    is_duplicate = F.col("first_id") < F.col("place_id")
    status = (
        F.when(
            F.expr("lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)"), "missing"
        )
        .when(~is_valid, "out_of_range")
        .when(is_duplicate, "duplicate")
        .otherwise("ok")
    )
    return salted_join(
        with_poll_order(locations), first_ids, ["lat", "lon"], "left"
    ).select(
        *locations.columns,
        "poll_order",
        status.alias("status"),
        F.when(is_duplicate, F.col("first_id")).alias("duplicate_of"),
    )
