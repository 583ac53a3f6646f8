"""Read and overwrite named tables stored in a folder or a catalog database."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billfold.sources.filesystem import exists


class Warehouse(ABC):
    """A set of tables in one format: Parquet by default, or any format the session supports."""

    def __init__(self, spark: SparkSession, location: str, table_format: str):
        self.spark = spark
        self.location = location
        self.table_format = table_format

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table by name."""

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written table."""


class FolderWarehouse(Warehouse):
    """A warehouse that stores each table in a subfolder of a root location."""

    def __init__(
        self, spark: SparkSession, location: str, table_format: str = "parquet"
    ):
        super().__init__(spark, location, table_format)
        self._written_schemas: dict[str, StructType] = {}

    def has(self, table: str) -> bool:
        return exists(self.spark, f"{self.location}/{table}")

    def read(self, table: str) -> DataFrame:
        schema = self._written_schemas.get(table)
        return self.spark.read.load(
            f"{self.location}/{table}", self.table_format, schema
        )

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        df.write.save(f"{self.location}/{table}", self.table_format, "overwrite")
        self._written_schemas[table] = df.schema
        return self.read(table)


class CatalogWarehouse(Warehouse):
    """A warehouse of managed tables in one catalog database, also queryable with SQL."""

    def __init__(
        self, spark: SparkSession, database: str, table_format: str = "parquet"
    ):
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        super().__init__(
            spark, spark.catalog.getDatabase(database).locationUri, table_format
        )
        self.database = database

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(f"{self.database}.{table}")

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(f"{self.database}.{table}", self.table_format, "overwrite")
        return self.read(table)
