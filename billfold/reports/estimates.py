"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    spark_partition_id,
)

from billfold.functions.dates import month_start, parse_date
from billfold.operators.quantiles import weighted_quantiles
from billfold.plans.star import StarSchema

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# At this sketch size, the count error is at most 3.5 / 16384 of the total line count.
_TRACKED_DESCRIPTIONS = 10_000
_MERGE_TASKS = 256

# Hash the names first, because HLL sketches ignore empty strings.
_PARTY_HASHES = {
    "vendor_count": "IF(vendor_name IS NULL, NULL, xxhash64(vendor_name))",
    "customer_count": "IF(customer_name IS NULL, NULL, xxhash64(customer_name))",
    "pair_count": """IF(
        vendor_name IS NULL OR customer_name IS NULL, NULL, xxhash64(vendor_name, customer_name)
    )""",
}


def approx_active_party_counts(headers: DataFrame) -> DataFrame:
    """Estimate distinct vendors, customers and vendor-customer pairs per month, year and overall.

    HLL sketches are built once at the month grain and merged for the coarser periods.
    """
    monthly_sketches = (
        headers.groupBy(month_start(parse_date("invoice_date")).alias("month"))
        .agg(
            count("*").alias("headers"),
            *(
                hll_sketch_agg(expr(hash_expr), _HLL_PRECISION).alias(name)
                for name, hash_expr in _PARTY_HASHES.items()
            ),
        )
        .dropna(subset="month")
    )
    period_sketches = monthly_sketches.selectExpr(
        "*",
        """stack(
            3, 'month', left(string(month), 7), 'year', string(year(month)), 'all', 'all'
        ) AS (grain, period_label)""",
    )
    merged_sketches = period_sketches.groupBy("grain", "period_label").agg(
        F.sum("headers").alias("headers"),
        *(hll_union_agg(name).alias(name) for name in _PARTY_HASHES),
    )
    # Union each sketch with itself to make the estimate independent of input order.
    return merged_sketches.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in _PARTY_HASHES}
    )


def amount_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice totals per currency and year."""
    invoices = star.invoices("year").dropna(subset="total_amount")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = weighted_quantiles(
        invoices, ["currency", "year"], "total_amount", "copies", quantiles
    )
    return estimates.withColumnRenamed("total_weight", "invoice_count")


def frequent_descriptions(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the descriptions estimated to make up at least ``min_share`` of all lines.

    Per-partition sketches are merged in two stages, so no single task receives them all. Raises
    ``ValueError`` if ``min_share`` is too small for the sketch to return every qualifying item.
    """
    if min_share < 2 / _TRACKED_DESCRIPTIONS:
        raise ValueError(
            f"The smallest share to ask for is {2 / _TRACKED_DESCRIPTIONS}."
        )
    partial_sketches = lines.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        expr(
            f"approx_top_k_accumulate(description, {_TRACKED_DESCRIPTIONS}) AS sketch"
        ),
        count("*").alias("lines"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_DESCRIPTIONS}) AS sketch"),
        F.sum("lines").alias("all_lines"),
    )
    top_k = math.ceil(2 / min_share)
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (description, estimated_lines)",
        "all_lines",
    )
    return estimates.filter(col("estimated_lines") >= col("all_lines") * min_share)
