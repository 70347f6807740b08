"""Overwrite individual partitions of a Parquet table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from perilscope.runtime import materialize


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, partition_values: Iterable
) -> None:
    """Overwrite the partitions in `partition_values` with `df`, leaving other partitions unchanged.

    Spark's dynamic partition overwrite skips partitions that have no rows in `df`, so those are
    emptied explicitly by path.
    """
    df = materialize(df)
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_col
    )
    catalog_utils = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    for value in set(partition_values) - set(
        df.agg(collect_set(partition_col)).first()[0]
    ):
        partition_dir = catalog_utils.getPartitionPathString(partition_col, str(value))
        df.drop(partition_col).limit(0).write.parquet(
            f"{path}/{partition_dir}", mode="overwrite"
        )
