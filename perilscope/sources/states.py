"""State reference data, either user-supplied or a built-in default of six Indian states."""

from pyspark.sql import DataFrame, SparkSession

from perilscope.functions.building import create_literal_df
from perilscope.sources.schemas import STATES_SCHEMA
from perilscope.sources.tables import read_table

# Fields: state, match priority, country and capital; February normals for rain (mm per day), temperature
# (degrees Celsius) and wind (m/s); and the excess over each normal that maps to maximum severity.
BUILT_IN_STATES = (
    ("Maharashtra", 0, "India", "Mumbai", 0.0, 22.0, 3.0, 80.0, 12.0, 10.0),
    ("Tamil Nadu", 1, "India", "Chennai", 0.5, 25.0, 4.5, 60.0, 10.0, 10.0),
    ("Odisha", 2, "India", "Bhubaneswar", 1.0, 22.0, 3.0, 80.0, 12.0, 10.0),
    ("Assam", 3, "India", "Guwahati", 2.0, 18.0, 2.5, 50.0, 15.0, 8.0),
    ("Uttar Pradesh", 4, "India", "Lucknow", 0.5, 16.0, 3.0, 40.0, 18.0, 8.0),
    ("Rajasthan", 5, "India", "Jaipur", 0.5, 16.0, 2.5, 30.0, 20.0, 10.0),
)


def read_states(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the listed states from Parquet, or return the built-in states if no path is given."""
    if path is not None:
        return read_table(spark, path, STATES_SCHEMA)
    rows = [
        dict(zip(STATES_SCHEMA.names, state, strict=True)) for state in BUILT_IN_STATES
    ]
    return create_literal_df(spark, rows, STATES_SCHEMA.toDDL())
