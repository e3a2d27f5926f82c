"""Default locations to poll when the caller provides none."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import LOCATION_SCHEMA

# Twenty financial centres in poll order, with latitude and longitude in degrees.
FINANCIAL_CENTRES = (
    ("New York", 40.7128, -74.0060),
    ("London", 51.5074, -0.1278),
    ("Tokyo", 35.6895, 139.6917),
    ("Hong Kong", 22.3193, 114.1694),
    ("Singapore", 1.3521, 103.8198),
    ("Shanghai", 31.2304, 121.4737),
    ("Paris", 48.8566, 2.3522),
    ("Frankfurt", 50.1109, 8.6821),
    ("Beijing", 39.9042, 116.4074),
    ("San Francisco", 37.7749, -122.4194),
    ("Dubai", 25.276987, 55.296249),
    ("Los Angeles", 34.0522, -118.2437),
    ("Sydney", -33.8688, 151.2093),
    ("Chicago", 41.8781, -87.6298),
    ("Seoul", 37.5665, 126.9780),
    ("Toronto", 43.6532, -79.3832),
    ("Mumbai", 19.0760, 72.8777),
    ("Zurich", 47.3769, 8.5417),
    ("Amsterdam", 52.3676, 4.9041),
    ("Riyadh", 24.7136, 46.6753),
)


def default_locations(spark: SparkSession) -> DataFrame:
    """Return the financial centres as a locations DataFrame."""
    rows = [
        (place_id, *location)
        for place_id, location in enumerate(FINANCIAL_CENTRES, start=1)
    ]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)
