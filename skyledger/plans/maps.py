"""Geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import sql
from skyledger.reports import maps
from skyledger.sources.inputs import read_locations, read_observations

_WHOLE_METRES = f"CAST(round({sql.haversine_metres('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) AS BIGINT)"


def weather_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures into 1-degree and 10-degree grid tiles.

    Each tile is identified by its south and west edges and aggregates the daily means of its positions.
    """
    return maps.compute_temperature_tiles(read_observations(spark, data_dir))


WEATHER_MAP_GRID_SQL = f"""
    SELECT day, cell_degrees, CAST(floor(latitude / cell_degrees) AS INTEGER) * cell_degrees AS south,
        CAST(floor(IF(longitude = 180, -180, longitude) / cell_degrees) AS INTEGER) * cell_degrees AS west,
        count(*) AS positions, avg(temp_celsius) AS avg_temp_celsius, min(temp_celsius) AS min_temp_celsius,
        max(temp_celsius) AS max_temp_celsius
    FROM (SELECT *, unnest([1, 10]) AS cell_degrees FROM {sql.POSITION_DAYS}) GROUP BY ALL"""


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each configured location's three nearest neighbours within 50 km, as fallbacks for failed requests.

    The search is exact. Distances are rounded to whole metres, and ties are broken by the lowest ``place_id``.
    """
    return maps.find_nearest_places(read_locations(spark, data_dir))


NEAREST_LOCATIONS_SQL = f"""
    WITH places AS MATERIALIZED (
        SELECT place_id, lat AS latitude, lon AS longitude FROM poll_locations
        WHERE isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180)
    SELECT place_id,
        CAST(row_number() OVER (PARTITION BY place_id ORDER BY distance_m, neighbour_id) AS INTEGER) AS nearness,
        neighbour_id, distance_m
    FROM (SELECT a.place_id, b.place_id AS neighbour_id, {_WHOLE_METRES} AS distance_m
          FROM places a JOIN places b ON a.place_id != b.place_id)
    WHERE distance_m <= 50000 QUALIFY nearness <= 3"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each position's daily temperature with its neighbours' to distinguish sensor faults from real weather.

    Neighbours are the eight nearest positions within 50 km. ``deviation`` is the difference from the median of the
    neighbours that reported that day; at least two are required.
    """
    return maps.compare_with_neighbours(read_observations(spark, data_dir))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
    WITH days AS {sql.POSITION_DAYS},
    places AS (SELECT DISTINCT latitude, longitude FROM days),
    links AS (
        SELECT a.*, b.latitude AS other_latitude, b.longitude AS other_longitude, {_WHOLE_METRES} AS distance_m
        FROM places a JOIN places b ON a != b WHERE distance_m <= 50000
        WINDOW nearest AS (PARTITION BY a.latitude, a.longitude ORDER BY distance_m, b.latitude, b.longitude)
        QUALIFY row_number() OVER nearest <= 8)
    SELECT d.*, count(*) AS neighbours, median(n.temp_celsius) AS neighbour_median,
        d.temp_celsius - median(n.temp_celsius) AS deviation
    FROM days d JOIN links USING (latitude, longitude)
    JOIN days n ON n.latitude = other_latitude AND n.longitude = other_longitude AND n.day = d.day
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""


def merge_drifting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each position to a station by transitively grouping coordinates up to 150 m apart.

    Coordinate drift splits a station's time series across multiple keys. Join on this mapping to recombine them.
    """
    return maps.assign_stations(read_observations(spark, data_dir))


MERGE_DRIFTING_POSITIONS_SQL = f"""
    WITH RECURSIVE places AS (
        SELECT latitude, longitude, count(*) AS readings, row_number() OVER (ORDER BY latitude, longitude) AS id
        FROM observations GROUP BY 1, 2),
    links AS MATERIALIZED (SELECT a.id, b.id AS other FROM places a JOIN places b ON {_WHOLE_METRES} <= 150),
    reached AS (SELECT id AS origin, id FROM places UNION SELECT origin, other FROM reached JOIN links USING (id))
    SELECT latitude, longitude, arg_min(latitude, id) OVER station AS station_latitude,
        arg_min(longitude, id) OVER station AS station_longitude, count(*) OVER station AS station_positions,
        CAST(sum(readings) OVER station AS BIGINT) AS station_readings
    FROM places JOIN (SELECT id, min(origin) AS first_id FROM reached GROUP BY id) USING (id)
    WINDOW station AS (PARTITION BY first_id)"""


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rain systems as connected components across adjacent grid cells and consecutive days.

    Returns one row per system, identified by its starting cell, with its duration and spatial extent.
    Adjacency includes diagonals and wraps across the antimeridian.
    """
    return maps.find_rain_areas(read_observations(spark, data_dir))


RAIN_SYSTEMS_SQL = f"""
    WITH RECURSIVE wet AS (
        SELECT *, row_number() OVER (ORDER BY day, south, west) AS id
        FROM (SELECT {sql.DAY} AS day, CAST(floor(latitude) AS INTEGER) AS south,
                  CAST(floor(IF(longitude = 180, -180, longitude)) AS INTEGER) AS west,
                  count(*) AS readings, max(rain_1h) AS peak
              FROM observations WHERE {sql.possible("rain_1h")} AND rain_1h > 0 GROUP BY ALL)),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM (SELECT *, day + unnest([-1, 0, 1]) AS near_day FROM wet) a
        JOIN wet b ON b.day = near_day AND abs(a.south - b.south) <= 1 AND abs(a.west - b.west) IN (0, 1, 359)),
    reached AS (
        SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
        UNION SELECT origin, other FROM reached JOIN links USING (id))
    SELECT min(day) AS first_day, arg_min(south, id) AS start_latitude, arg_min(west, id) AS start_longitude,
        max(day) AS last_day, count(*) AS cell_days, count(DISTINCT (south, west)) AS cells,
        CAST(sum(readings) AS BIGINT) AS wet_readings, max(peak) AS peak_rain_1h
    FROM wet JOIN (SELECT id, min(origin) AS first_id FROM reached GROUP BY id) USING (id) GROUP BY first_id"""
