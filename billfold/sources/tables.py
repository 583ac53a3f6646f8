"""Batch and streaming readers for the input tables in a data folder.

Each table is stored as either ``<name>.parquet`` or the ``bronze_<name>`` written by the jobs, so
a warehouse folder can also be used as a data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from billfold.sources.filesystem import exists
from billfold.sources.schemas import (
    BRONZE_LINE_ITEMS,
    INPUT_TABLES,
    to_ddl,
    require_schema,
)

# Limits the micro-batch size while a stream catches up on a backlog.
DEFAULT_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def find_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return ``table_path``, or the bronze table's path if only that exists."""
    input_path = table_path(data_dir, table)
    bronze_path = f"{data_dir}/bronze_{table}"
    return (
        bronze_path
        if exists(spark, bronze_path) and not exists(spark, input_path)
        else input_path
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    schema = INPUT_TABLES[table]
    df = spark.read.schema(to_ddl(schema)).parquet(find_table(spark, data_dir, table))
    return df.selectExpr(*schema)


def read_stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(find_table(spark, data_dir, table))


def read_checked_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate its stored schema against the declared schema."""
    return require_schema(
        read_stored_table(spark, data_dir, table), INPUT_TABLES[table], table
    )


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extracted invoice headers, one row per file and extraction run."""
    return read_table(spark, data_dir, "extracted_invoices")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extracted line items, one row per item and run. ``file_name`` is null if not stored."""
    path = find_table(spark, data_dir, "extracted_line_items")
    return (
        spark.read.schema(to_ddl(BRONZE_LINE_ITEMS))
        .parquet(path)
        .select(*BRONZE_LINE_ITEMS)
    )


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issuer's metadata for each issued invoice."""
    return read_table(spark, data_dir, "invoice_metadata")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, picking up new files regardless of modification time."""
    # The file stream source rejects a path to a single file but accepts it as a glob pattern.
    folder, _, name = find_table(spark, data_dir, table).rpartition("/")
    schema = (
        BRONZE_LINE_ITEMS if table == "extracted_line_items" else INPUT_TABLES[table]
    )
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", True)
        .parquet(f"{folder}/{{{name}}}")
    )
