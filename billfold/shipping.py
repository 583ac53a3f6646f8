"""Distribute this package to executors so they do not need it preinstalled."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from billfold.sources.filesystem import write_bytes
from billfold.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application. Call before any task uses its code."""
    if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
