"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder set by ``spark.checkpoint.dir``. Only local sessions, where
all tasks share a disk, fall back to a temporary folder.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billfold.sources.filesystem import remove_folder

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_ACTIVE_SCOPE_TABLES: ContextVar[list[str] | None] = ContextVar(
    "tables_of_open_block", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, configuring it if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="billfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    Unlike ``checkpoint``, this allows column pruning and gives the planner accurate size statistics,
    so it can broadcast a small result without first shuffling the other side of a join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    if (table_paths := _ACTIVE_SCOPE_TABLES.get()) is not None:
        table_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def keeping_last_table(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete all tables materialised in this scope except the last."""
    table_paths: list[str] = []
    outer_scope_paths = _ACTIVE_SCOPE_TABLES.get()
    _ACTIVE_SCOPE_TABLES.set(table_paths)
    try:
        yield
    finally:
        _ACTIVE_SCOPE_TABLES.set(outer_scope_paths)
    for path in table_paths[:-1]:
        remove_folder(spark, path)
    if outer_scope_paths is not None:
        outer_scope_paths += table_paths[-1:]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until exit. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
