"""Cluster vendors by volume, invoice amount and data quality."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from billfold.model import Excluding, measure_query
from billfold.plans.star import StarSchema
from billfold.sources.scratch import checkpoint

FEATURES = ("log_count", "log_amount", "issue_share")

_VENDORS_PER_TASK = 100_000


def vendor_features(star: StarSchema, min_invoices: int = 5) -> DataFrame:
    """Build features for vendors with at least ``min_invoices`` and a positive mean amount."""
    vendor_filter = {"Vendors.vendor_name": Excluding(None)}
    measures = ["Invoice_Count", "Avg_Invoice_Amount", "Issue_Rate"]
    return (
        measure_query(star, measures, list(vendor_filter), vendor_filter)
        .filter(f"invoice_count >= {min_invoices} AND avg_invoice_amount > 0")
        .selectExpr(
            "vendor_name",
            "ln(invoice_count) AS log_count",
            "ln(avg_invoice_amount) AS log_amount",
            "coalesce(issue_rate, 0) AS issue_share",
        )
    )


def segment(features: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add each vendor's k-means ``segment``, with every feature scaled to unit variance.

    k-means samples its initial centroids per partition. Vendors are therefore partitioned and
    sorted deterministically, so that the same input always produces the same segments.
    """
    vendors = checkpoint(features)
    stddev_exprs = [
        f"IF(min({name}) < max({name}), float(stddev_pop({name})), NULL)"
        for name in FEATURES
    ]
    vendor_count, *stddevs = vendors.selectExpr("count(*)", *stddev_exprs).first()
    scaled_cols = [
        col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_cols:
        return vendors.withColumn("segment", lit(0))

    vectorised = vendors.withColumn("features", array_to_vector(array(*scaled_cols)))
    repartitioned = vectorised.repartition(
        math.ceil(vendor_count / _VENDORS_PER_TASK), "vendor_name"
    )
    estimator = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    )
    model = estimator.fit(repartitioned.sortWithinPartitions("vendor_name"))
    return model.transform(vectorised).drop("features")
