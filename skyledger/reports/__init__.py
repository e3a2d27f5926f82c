"""Read-only reports that transform the collector's tables into DataFrames."""
