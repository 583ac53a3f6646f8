"""Partitioning helpers for compute-intensive per-row transformations."""

from pyspark.sql import DataFrame


def repartition_for_compute(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition small but compute-intensive rows into at least one partition per core.

    The partition count is explicit because Spark sizes partitions by data volume, not compute cost.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), unique_key
    )


def ensure_min_partitions(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a batch input only if it has fewer partitions than the cluster has cores.

    Documents compress well and are expensive to render or parse, so even a file that Spark reads as
    one split is worth repartitioning. Large inputs have enough splits and are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, unique_key)
