"""Incrementally loaded party dimension with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.keys import with_surrogate_id
from billfold.plans.silver import VENDOR, PartyColumns, get_distinct_parties
from billfold.sources.filesystem import make_folder


class AppendOnlyDimension:
    """An append-only table of names and addresses with their surrogate keys and year first seen."""

    def __init__(self, spark: SparkSession, path: str, party: PartyColumns = VENDOR):
        self._spark = spark
        self._path = path
        self._party = party
        make_folder(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the dimension that is unaffected by later loads."""
        name, address, party_id = self._party
        schema = f"{name} string, {address} string, {party_id} bigint, first_year int"
        return self._spark.read.schema(schema).parquet(self._path)

    def load(self, year: int, headers: DataFrame) -> None:
        """Append the parties in ``headers`` that are not yet in the dimension."""
        natural_key = [self._party.name, self._party.address]
        existing = self.read()
        new_parties = null_safe_join(
            get_distinct_parties(headers, self._party),
            existing,
            natural_key,
            "left_anti",
        )
        with_ids = with_surrogate_id(
            union_all([existing, new_parties]), natural_key, self._party.id
        )
        inserts = with_ids.filter("first_year IS NULL").withColumn(
            "first_year", lit(year)
        )
        inserts.write.parquet(self._path, mode="append")
