"""Geospatial reports: map tiles, nearest neighbours, stations and rain areas."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates, south_edge, west_edge
from skyledger.functions.quality import has_rain
from skyledger.functions.times import day_number
from skyledger.operators.components import label_components
from skyledger.operators.daily import position_days
from skyledger.operators.neighbours import (
    label_spatial_components,
    find_nearest_neighbours,
)
from skyledger.operators.skew import salted_join
from skyledger.schema import POSITION
from skyledger.session import materialize

NEIGHBOURHOOD_METRES = 50_000


def compute_temperature_tiles(
    observations: DataFrame, cell_sizes: Sequence[int] = (1, 10)
) -> DataFrame:
    """Aggregate daily temperatures per grid cell for each cell size, given in degrees.

    Positions are weighted equally, regardless of how often they were polled.
    """

    def snap_to_grid(degree_edge: Column) -> Column:
        return degree_edge - F.pmod(degree_edge, "cell_degrees")

    return (
        position_days(observations)
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_sizes))))
        .withColumns(
            {
                "south": snap_to_grid(south_edge("latitude")),
                "west": snap_to_grid(west_edge("longitude")),
            }
        )
        .groupBy("day", "cell_degrees", "south", "west")
        .agg(
            F.count("*").alias("positions"),
            F.avg("temp_celsius").alias("avg_temp_celsius"),
            F.min("temp_celsius").alias("min_temp_celsius"),
            F.max("temp_celsius").alias("max_temp_celsius"),
        )
    )


def find_nearest_places(
    locations: DataFrame, count: int = 3, max_metres: int = NEIGHBOURHOOD_METRES
) -> DataFrame:
    """Find each listed place's nearest neighbours, whose readings can be used as fallbacks."""
    valid_locations = locations.filter(has_valid_coordinates("lat", "lon"))
    places = valid_locations.selectExpr(
        "place_id AS id", "lat AS latitude", "lon AS longitude"
    )
    return find_nearest_neighbours(places, count, max_metres).withColumnsRenamed(
        {"id": "place_id", "neighbour": "neighbour_id"}
    )


def compare_with_neighbours(
    observations: DataFrame, count: int = 8, max_metres: int = NEIGHBOURHOOD_METRES
) -> DataFrame:
    """Compare each position's daily temperature with its nearest neighbours' median, if at least two have data."""
    daily_temps = materialize(position_days(observations))
    positions = materialize(daily_temps.select(*POSITION).distinct())
    neighbour_pairs = find_nearest_neighbours(
        positions.withColumn("id", F.struct(*POSITION)), count, max_metres
    )
    # Salt the join: when many distances tie, the same few neighbours are always selected and become hot keys.
    neighbour_temps = salted_join(
        materialize(neighbour_pairs.select("id", "neighbour.*")), daily_temps, POSITION
    )
    neighbourhoods = (
        daily_temps.unionByName(
            neighbour_temps.selectExpr("id.*", "day", "temp_celsius AS nearby"),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION, "day")
        .agg(
            F.max("temp_celsius").alias("temp_celsius"),
            F.count("nearby").alias("neighbours"),
            F.sort_array(F.collect_list("nearby")).alias("nearby"),
        )
    )
    return (
        neighbourhoods.filter("temp_celsius IS NOT NULL AND neighbours >= 2")
        .withColumn(
            "neighbour_median",
            F.expr("(nearby[(neighbours - 1) DIV 2] + nearby[neighbours DIV 2]) / 2"),
        )
        .withColumn("deviation", F.col("temp_celsius") - F.col("neighbour_median"))
        .drop("nearby")
    )


def assign_stations(observations: DataFrame, link_metres: int = 150) -> DataFrame:
    """Cluster positions into stations: the connected components formed by linking positions within ``link_metres``.

    A station is identified by its position with the smallest latitude, then longitude.
    """
    positions = observations.groupBy(*POSITION).agg(F.count("*").alias("readings"))
    labelled = materialize(label_spatial_components(positions, link_metres))
    station_stats = labelled.groupBy("component").agg(
        F.min(F.struct(*POSITION)).alias("first"),
        F.count("*").alias("station_positions"),
        F.sum("readings").alias("station_readings"),
    )
    return salted_join(labelled, station_stats, ["component"]).selectExpr(
        *POSITION,
        "first.latitude AS station_latitude",
        "first.longitude AS station_longitude",
        "station_positions",
        "station_readings",
    )


def find_rain_areas(observations: DataFrame) -> DataFrame:
    """Return one row per connected component of rainy one-degree cells, adjacent in space or across consecutive days."""

    def node_id(day_offset: int, lat_offset: int, lon_offset: int) -> Column:
        """Return the ID of the cell-day at this offset. A padding row prevents the poles from being adjacent."""
        return F.expr(
            f"((day + {day_offset}) * 182L + south + 90 + {lat_offset}) * 360 + pmod(west + 180 + {lon_offset}, 360)"
        )

    cell_days = materialize(
        observations.filter(has_rain())
        .withColumns(
            {
                "day": day_number("dt"),
                "south": south_edge("latitude"),
                "west": west_edge("longitude"),
            }
        )
        .groupBy("day", "south", "west")
        .agg(F.count("*").alias("readings"), F.max("rain_1h").alias("peak"))
        .withColumn("node", node_id(0, 0, 0))
    )
    forward_neighbour_ids = [
        node_id(*offset)
        for offset in product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    candidate_edges = cell_days.select(
        F.col("node").alias("a"), F.explode(F.array(*forward_neighbour_ids)).alias("b")
    )
    edges = candidate_edges.join(cell_days.selectExpr("node AS b"), "b", "left_semi")
    rain_areas = (
        label_components(cell_days, edges)
        .groupBy("component")
        .agg(
            F.date_from_unix_date(F.min("day")).alias("first_day"),
            F.min_by("south", "node").alias("start_latitude"),
            F.min_by("west", "node").alias("start_longitude"),
            F.date_from_unix_date(F.max("day")).alias("last_day"),
            F.count("*").alias("cell_days"),
            F.count_distinct("south", "west").alias("cells"),
            F.sum("readings").alias("wet_readings"),
            F.max("peak").alias("peak_rain_1h"),
        )
    )
    return rain_areas.drop("component")
