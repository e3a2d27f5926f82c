"""Validate observations and quarantine physically impossible ones."""

from pyspark.sql import DataFrame

from skyledger.functions.quality import broken_rules, passes_quality_rules
from skyledger.functions.times import epoch_to_day_sql
from skyledger.schema import KEY, STORED_COLUMN_NAMES, STRING, struct_of, types_of
from skyledger.sources.layouts import TableLayout, Table

IMPOSSIBLE_OBSERVATIONS = TableLayout(
    struct_of(**types_of(STORED_COLUMN_NAMES), broken_rules=STRING),
    KEY,
    epoch_to_day_sql("dt"),
)


def split_by_rules(
    observations: DataFrame, clean_table: Table, quarantine: Table
) -> None:
    """Write valid observations to ``clean_table`` and invalid ones, with their ``broken_rules``, to ``quarantine``."""
    quarantine.replace(
        observations.filter(~passes_quality_rules()).withColumn(
            "broken_rules", broken_rules()
        )
    )
    clean_table.load(observations.filter(passes_quality_rules()))
