"""Job progress metadata, persisted alongside the job's tables."""

import json
from contextlib import suppress
from typing import Any

from pyspark.sql import SparkSession

from billfold.sources.filesystem import read_text, write_text


class ProgressStore:
    """A small persisted dictionary that is replaced atomically on any file system.

    Writes alternate between two files, so an interrupted write leaves the previous version readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._paths = [f"{folder}/_progress-{index}.json" for index in (0, 1)]

    def read(self) -> dict[str, Any]:
        """Return the last committed values, or an empty dict if there are none."""
        return self._latest()["values"]

    def write(self, **values: Any) -> None:
        """Atomically replace all stored values."""
        version = self._latest()["serial"] + 1
        entry = json.dumps({"serial": version, "values": values})
        write_text(self._spark, self._paths[version % 2], entry)

    def _latest(self) -> dict[str, Any]:
        entries = [{"serial": 0, "values": {}}]
        for path in self._paths:
            with suppress(json.JSONDecodeError):
                entries.append(json.loads(read_text(self._spark, path)))
        return max(entries, key=lambda entry: entry["serial"])
