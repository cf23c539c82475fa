"""A folder that holds the input tables, each as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdock.runtime import new_shared_path
from claimdock.session import apply_sql_settings
from claimdock.sources.store import Store
from claimdock.tables import REPORTS, SHEET_ROWS, Table


class Dataset:
    """Read-only access to the input tables. The constructor applies the library's session settings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_sql_settings(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def archive(self) -> tuple[DataFrame, DataFrame]:
        """Read the archived reports and their sheet rows."""
        return self.read(REPORTS), self.read(SHEET_ROWS)

    def new_store(self, *tables: Table) -> Store:
        """Create a store in the shared folder with this dataset's `tables` registered as version 0."""
        store = Store(self.spark, new_shared_path(self.spark, "store"))
        store.adopt({table: self.path(table) for table in tables})
        return store
