"""Manage tables and views in the Spark session catalog."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.text import sql_literal
from shoptrail.sources import files
from shoptrail.sources.scratch import get_app_checkpoint_dir, unique_name


class Schema:
    """A catalog schema, created if missing. Table and view methods return the schema-qualified name."""

    def __init__(
        self, spark: SparkSession, name: str, warehouse_dir: str | None = None
    ):
        """Create the schema if missing, under ``warehouse_dir`` or the session's default warehouse directory."""
        self.spark = spark
        self.name = name.strip()
        if not self.name:
            raise ValueError("The schema name must not be empty")
        statement = f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)}"
        if warehouse_dir:
            statement += f" LOCATION {sql_literal(files.qualify_path(spark, files.join(warehouse_dir, self.name)))}"
        spark.sql(statement)

    @classmethod
    def named_or_scratch(cls, spark: SparkSession, name: str | None = None) -> Self:
        """Get or create the schema ``name``, or create one in the shared scratch directory if ``name`` is None."""
        return (
            cls(spark, unique_name("shoptrail"), get_app_checkpoint_dir(spark))
            if name is None
            else cls(spark, name)
        )

    def store_table(self, name: str, df: DataFrame) -> str:
        """Create or replace a Parquet table from ``df`` in the schema's directory."""
        df.write.saveAsTable(
            self._full_name(name), "parquet", "overwrite", path=self._table_path(name)
        )
        return self._full_name(name)

    def attach_table(self, name: str, path: str, columns_ddl: str) -> str:
        """Register existing Parquet files as an external table without copying or deleting any files."""
        table = self._full_name(name)
        location = sql_literal(files.qualify_path(self.spark, path))
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and is not an external table, so dropping it would lose data"
                )
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION {location}"
        )
        return table

    def find_table(self, name: str, columns_ddl: str) -> str:
        """Look up a table written by ``store_table``, re-registering it if it is missing from the catalog."""
        if self.spark.catalog.tableExists(self._full_name(name)):
            return self._full_name(name)
        if not files.exists(self.spark, self._table_path(name)):
            raise FileNotFoundError(f"Schema {self.name} has no table {name}")
        return self.attach_table(name, self._table_path(name), columns_ddl)

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a permanent view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._full_name(name)} AS {query}")
        return self._full_name(name)

    def _full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def _table_path(self, name: str) -> str:
        return files.join(
            self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri,
            name,
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
