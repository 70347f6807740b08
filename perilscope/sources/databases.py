"""Storage backends for named result tables: Spark catalog databases and JDBC databases."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from perilscope.config import PAIR_KEYS
from perilscope.functions.building import quoted

# Tables with this column hold event-level data, so JDBC reads are range-partitioned on it across connections.
_PARTITION_COLUMN = "start_year"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session catalog, created on first write (at `location`, if given)."""

    spark: SparkSession
    name: str
    location: str | None = None

    def qualify(self, name: str) -> str:
        """Return the quoted, fully qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def read_table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualify(name))

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Save `df` as a Parquet table, overwriting any existing table."""
        # An explicit path also overwrites files left by a session that used a different catalog.
        path = f"{self._create()}/{name}"
        df.write.saveAsTable(
            self.qualify(name), format="parquet", mode="overwrite", path=path
        )

    def point_table_at(self, name: str, path: str) -> None:
        """Atomically set a table's location to fully written Parquet files, creating the table if needed."""
        self._create()
        qualified_name = self.qualify(name)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_string_literal(path)}"
            )
        else:
            self.spark.catalog.createTable(qualified_name, path, "parquet")

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        if self.spark.catalog.databaseExists(quoted(self.name)):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualify(name)}")

    def _create(self) -> str:
        location_clause = (
            f" LOCATION {_sql_string_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)}{location_clause}"
        )
        return self.location or self.spark.catalog.getDatabase(self.name).locationUri


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC. The caller supplies credentials and other connection `properties`."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def qualify(self, name: str) -> str:
        """Return the name used to reference a table in view definitions."""
        return name

    def read_table(self, name: str) -> DataFrame:
        """Read a table or view."""
        # Disable predicate pushdown because some databases cannot compare long text types such as CLOB.
        properties = {
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
        } | self.properties
        unpartitioned_df = self.spark.read.jdbc(self.url, name, properties=properties)
        if _PARTITION_COLUMN not in unpartitioned_df.columns:
            return unpartitioned_df
        partition_col = self._in_dialect(quoted(_PARTITION_COLUMN))
        bounds_query = f"(SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {name}) span"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        partition_args = (
            partition_col,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
        )
        return self.spark.read.jdbc(
            self.url, name, *partition_args, properties=properties
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`. If the schema is unchanged, truncate it to preserve dependent views."""
        properties = {"numPartitions": str(self.connections)}
        if self._exists(name) and self.read_table(name).dtypes == df.dtypes:
            properties["truncate"] = "true"
        if key_column_types := [
            f"{key} VARCHAR(1000)" for key in PAIR_KEYS if key in df.columns
        ]:
            properties["createTableColumnTypes"] = ", ".join(key_column_types)
        df.write.jdbc(
            self.url, name, mode="overwrite", properties=properties | self.properties
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. The query must be standard SQL, with column names in backticks."""
        self.drop_view(name)
        self._execute(f"CREATE VIEW {name} AS {self._in_dialect(query)}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        if self._exists(name):
            self._execute(f"DROP VIEW {name}")

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _in_dialect(self, sql: str) -> str:
        return re.sub(
            "`([^`]*)`", lambda match: self._dialect().quoteIdentifier(match[1]), sql
        )

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self.properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection

    def _execute(self, sql: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(sql)

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()


Database = CatalogDatabase | JdbcDatabase
